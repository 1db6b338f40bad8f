"""Ranked search, periodic runs and toxicity on small tables with odd rows."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.llm import ranked_search
from paddock.llm.periodic_runs import find_periodic_runs, periodic_runs
from paddock.llm.queries import periodic_run_report
from paddock.llm.ranked_search import search_items
from paddock.llm.toxicity import learn_toxicity, toxicity_scores
from tests.llm import brute

EXTRA = "doc_id bigint, text string, score string, rank int, item int, runs string, predicted string"


def made_up_documents():
    """Invented texts with ties, copies, nulls, blanks and a long one."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 3))) for _ in range(120)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [prose(rng.randint(1, 60)) for _ in range(150)] + [prose(20_000), None, "", " \n", "#?", "AB ab, Ab-a"]
    texts += [texts[3]] * 30
    return list(enumerate(texts)), [(1, prose(12)), (2, "ab ab zz"), (3, "nowhere"), (4, None), (5, texts[3])]


def test_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 2)  # several blocks of items
    monkeypatch.setattr(ranked_search, "SKETCHES", 7)
    texts, items = made_up_documents()
    documents = spark.createDataFrame([(*row, "s", 1, 2, "r", "p") for row in texts], EXTRA).repartition(5)
    found = search_items(documents, spark.createDataFrame(items, "item_id int, text string"))
    got = sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found.collect())
    assert got == brute.ranked(texts, items)


def test_search_with_missing_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (3, "c")], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, "a"), ("x", "a")], "item_id string, text string")
    found = [(r["item_id"], r["rank"], r["doc_id"]) for r in search_items(rows, items).collect()]
    assert sorted(found, key=str) == sorted([(i, n, d) for i in (None, "x") for n, d in ((1, 7), (2, 7), (3, None))], key=str)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=40), st.lists(st.integers(0, 2), min_size=1, max_size=6),
    st.integers(0, 7), st.sampled_from([(6, 4), (2, 2), (1, 3), (9, 2)]),
)
def test_runs_equal_comparing_all_distances(before, unit, times, limits):
    words = before + unit * times + before[:3]
    assert periodic_runs(np.array(words, dtype=np.int64), *limits) == brute.periodic_runs(words, *limits)


def test_runs_of_documents(spark):
    # Invented texts; equal words of neighbouring texts must not join into one run.
    long = "x y z " * 3000 + "end"
    texts = ["a a a a", "a a a a", None, "", " \t", "Say:\n no no  no no no no no, yes", long, long]
    rows = spark.createDataFrame([(None if i == 5 else i, t, "", 0, 0, "r", "") for i, t in enumerate(texts)], EXTRA)
    got = find_periodic_runs(rows.coalesce(1)).collect()
    runs = [[tuple(run) for run in r["runs"]] for r in got]
    assert runs == [[], [], [], [], [], [(1, 6, 1)], [(0, 9000, 3)], [(0, 9000, 3)]]
    assert [r["collapsed"] for r in got] == ["a a a a"] * 2 + [""] * 3 + ["Say: no no, yes"] + ["x y z end"] * 2
    report = periodic_run_report(rows).where("doc_id = 6").first()
    assert tuple(report)[:6] == (6, 1, 0, 9000, 3, 3_000_000)
    assert report["runs_sha256"] == hashlib.sha256(b"0,9000,3\n").hexdigest()
    assert report["collapsed_sha256"] == hashlib.sha256(b"x y z end").hexdigest()


def test_toxicity_needs_the_pair(spark):
    # Invented texts: an insult or the mention of a group alone is harmless, both together are not.
    rng = random.Random(3)
    prose = lambda: [rng.choice(["river", "stone", "cloud", "field", "bread", "glass"]) + rng.choice("abcdefgh") for _ in range(15)]

    def text(insult, group):
        words = prose() + ["fools"] * insult + ["northerners"] * group
        rng.shuffle(words)
        return " ".join(words)

    kinds = [(0, 0), (1, 0), (0, 1), (1, 1)]
    rows = [(i, text(*kinds[i % 4]), "s", 1, 2, "r", "p") for i in range(1200)] + [(None, None, "s", 1, 2, "r", "p")]
    documents = spark.createDataFrame(rows, EXTRA)
    labels = spark.createDataFrame([(i, int(i % 4 == 3)) for i in range(800)] + [(5, None), (None, 1)], "doc_id bigint, label int")
    found = toxicity_scores(documents, learn_toxicity(documents, labels))
    assert found.columns == ["doc_id", "rank", "item", "runs", "score", "predicted"]
    scores = {r["doc_id"]: r for r in found.collect()}
    assert all(scores[i]["predicted"] == int(i % 4 == 3) for i in range(800, 1200))
    assert 0 <= scores[None]["score"] < 0.3


def test_toxicity_without_anything_to_learn(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    machine = learn_toxicity(documents, labels)
    assert [r["score"] for r in toxicity_scores(documents, machine).collect()] == pytest.approx([0, 0], abs=1e-6)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, item_id int")
    some = spark.createDataFrame([(1, "word", 2)], empty.schema)
    for result in (search_items(empty, some), search_items(some, empty), search_items(empty, empty), find_periodic_runs(empty)):
        assert result.count() == 0
    assert toxicity_scores(empty, learn_toxicity(empty, empty.selectExpr("doc_id", "1 as label"))).count() == 0
