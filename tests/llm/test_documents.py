"""Corpus operators on small tables with odd rows, against plain Python versions."""

import hashlib
import random
import time

import pytest
from pyspark.sql import functions as F

from paddock.llm.decontamination import benchmark_hits
from paddock.llm.exact_duplicates import exact_duplicates, golomb_decode, golomb_encode
from paddock.llm.mixing import mix_sources
from paddock.llm.near_duplicates import near_duplicates
from paddock.llm.personal_data import BASE_KINDS, personal_data, span_list
from paddock.llm.quality import quality_scores
from paddock.llm.repeated_text import remove_repeated, stretches
from tests.llm import brute

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, label int, size string"
ITEMS = [(1, "the quick brown fox jumps over the lazy dog and then sleeps"), (2, "Zwei Wörter"), (3, None), (None, "x y")]


def made_up_texts():
    """Invented texts: copies, near copies, shared passages, blanks only, nulls, one very long."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = prose(120), prose(40)
    near = base.split()
    near[60] = "changed"
    texts = [None, "", " \t\n", "one", "One", "two words", base, base, base + "  ", " ".join(near), base.upper()]
    texts += [prose(30) + " " + passage + " " + prose(30) for _ in range(6)]
    texts += [passage, prose(9000) + passage, "ab " * 300, "é" * 150, "é" * 150 + "x"]
    texts += [f"so {ITEMS[0][1].upper()}! {prose(5)}", "Here: zwei  wörter.", prose(50), "#$% " * 40]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", "x", 1, "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_benchmark_hits(spark, documents, texts):
    want = brute.benchmark_hits(texts, [i for i in ITEMS if i[0] is not None])
    got = benchmark_hits(documents, spark.createDataFrame(ITEMS, "item_id bigint, text string"))
    assert set(documents.columns) < set(got.columns)
    for r in got.collect():
        n_words, n_hit, items = want[r["doc_id"]]
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (n_words, n_hit, len(items))
        assert r["items_sha256"] == hashlib.sha256(",".join(items).encode()).hexdigest()
    assert sum(1 for _, hit, _ in want.values() if hit) == 2


def test_exact_duplicates(documents, texts):
    want = brute.exact_duplicates(texts)
    got = exact_duplicates(documents, owners=5).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r["keep_id"], r["group_size"], r["text_sha256"]) == want[r["doc_id"]]
        assert r["kept"] == (r["doc_id"] == r["keep_id"])


def test_one_of_fully_equal_rows_stays(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "ab")], "doc_id bigint, text string")
    assert sorted(r["kept"] for r in exact_duplicates(rows).collect()) == [False, False, True]


def test_golomb_round_trip():
    import numpy as np

    for size in (1, 2, 50, 3000):
        values = np.unique(np.random.default_rng(size).integers(0, 1 << 40, size))
        assert (golomb_decode(len(values), *golomb_encode(values, 1 << 40)) == values).all()


@pytest.mark.parametrize("width, share", [(3, 85), (5, 80)])
def test_near_duplicates(documents, texts, width, share):
    want = brute.near_duplicates(texts, width, share)
    for r in near_duplicates(documents, width, share).collect():
        assert (r["n_shingles"], r["component_id"]) == want[r["doc_id"]]
        assert r["kept"] == (r["doc_id"] == r["component_id"])


def test_remove_repeated(documents, texts):
    want = brute.repeated_bytes(texts)
    for r in remove_repeated(documents).collect():
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == want[r["doc_id"]]
        assert hashlib.sha256(r["kept"]).hexdigest() == r["kept_sha256"]


@pytest.mark.parametrize("length", [80, 120, 200, 255])
def test_remove_repeated_strings_of_other_lengths(spark, length):
    # Invented texts of shared passages, some of them changed in the middle.
    rng = random.Random(length)
    letters = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    passages = [letters(rng.randint(length - 20, 3 * length)) for _ in range(12)]

    def changed(text):
        at = rng.randrange(len(text))
        return text[:at] + "X" + text[at + 1 :] if rng.random() < 0.5 else text

    texts = [(i, "".join(changed(rng.choice(passages)) + letters(rng.randint(0, 30)) for _ in range(4))) for i in range(120)]
    want = brute.repeated_bytes(texts, length)
    found = remove_repeated(spark.createDataFrame(texts, "doc_id bigint, text string"), length).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == want


def test_anchors_far_into_a_long_text():
    import numpy as np

    # Invented bytes; the passage starts after the first 16 MiB.
    rng = np.random.default_rng(6)
    passage = rng.bytes(5000)
    begin = (1 << 24) + 1000
    found = stretches([rng.bytes(begin) + passage], 100)
    alone = stretches([passage], 100)
    places = lambda s: set(zip((s["start"] + s["shift"]).tolist(), s["anchor"].tolist()))
    assert {(place + begin, anchor) for place, anchor in places(alone)} <= places(found)
    assert found["count"].sum() == begin + 5000 - 99


def test_mix_sources(documents, texts):
    rows = mix_sources(documents).collect()
    again = mix_sources(documents.repartition(5)).collect()
    taken = lambda found: {r["doc_id"]: r["taken"] for r in found}
    assert taken(rows) == taken(again)
    sizes = {}
    for r in rows:
        assert r["size"] == len((r["text"] or "").split()) and r["taken"] <= 2 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    want = brute.targets(sizes)
    for source, target in want.items():
        own = [r for r in rows if r["source"] == source]
        assert own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own) / 2


def test_longer_documents_are_taken_with_their_odds(spark):
    # Invented texts of four lengths in one source, which the mix takes one and a half times.
    lengths, each = [1, 50, 200, 1000], 3000
    rows = spark.range(len(lengths) * each).select(
        F.col("id").alias("doc_id"), F.lit("web").alias("source"),
        F.repeat(F.lit("w "), F.get(F.array(*map(F.lit, lengths)), (F.col("id") % 4).cast("int"))).alias("text"),
    )
    found = {r[0]: r[1] for r in mix_sources(rows).groupBy("size").agg(F.avg(F.col("copies") - 1)).collect()}
    odds = {n: 0.25 + 0.75 * n / (n + 200) for n in lengths}
    chance = lambda n, factor: factor * odds[n] / (1 + factor * odds[n])
    low, high = 0.0, 100.0
    for _ in range(60):  # the factor with which the expected words are half of all
        factor = (low + high) / 2
        few = sum(n * chance(n, factor) for n in lengths) < sum(lengths) / 2
        low, high = (factor, high) if few else (low, factor)
    assert found == {n: pytest.approx(chance(n, factor), abs=0.04) for n in lengths}
    assert found[1000] > found[1] + 0.2


def test_personal_data(spark):
    # Invented contact details; the card and account numbers are public examples for tests.
    text = (
        "é me@mail.example.org.x_you@b.co 300.1.1.1 10.0.0.255, 4111 1111-1111 1111, 4111111111111112, "
        "+1 (555) 010-9999 call GB82 WEST 1234 5698 7654 32 078-05-1120 ssn 078-05-1121"
    )
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "9" * 50_000 + "a" * 50_000)], "doc_id int, text string")
    got = {r[0]: r[1] for r in personal_data(rows).select("doc_id", span_list(F.col("spans"))).collect()}
    found = [tuple(s.split(":")) for s in got[1].split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in found] == [
        ("email", "me@mail.example.org.x"), ("email", "_you@b.co"), ("ip", "10.0.0.255"),
        ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "078-05-1121"),
    ]
    assert got[2] == got[3] == got[4] == ""


def test_personal_data_equals_plain_patterns(spark):
    # Invented texts in which addresses, cards and phones touch, overlap and fail their checks.
    rng = random.Random(11)
    parts = ["a.b@c.d", "@", ".", "x", "é ", "10.0.0.1", "256.1.1.1.7", "4111 1111 1111 1111", "4 1 1 1-1 1 1 1 1 1 1 1 1 1 1 1",
             "+1 (555) 010-9999", "+", "-", " ", "0", "7", "12", "\n", "mail ", "card "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(400)]
    texts += [" ".join(f"u{i}@host{i % 7}.example" for i in range(600))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    base = F.filter("spans", lambda s: s["place"] < len(BASE_KINDS))
    found = personal_data(rows).select("doc_id", span_list(base)).collect()
    assert {r[0]: r[1] for r in found} == {i: brute.personal_spans(text) for i, text in enumerate(texts)}


def test_context_of_personal_data_reaches_over_other_matches(spark):
    # Invented numbers; the word stands before the first, within reach of the second but not of the last.
    text = "ssn 078-05-1120 078-05-1121 078-05-1122 078-05-1123 078-05-1124"
    found = personal_data(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()["spans"]
    assert [s["start"] for s in found if s["kind"] == "ssn"] == [4, 16, 28, 40]


def test_a_log_with_very_many_addresses(spark):
    # An invented server log.
    count = 60_000
    rows = spark.range(1).select(F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(count)), lambda i: F.concat(F.lit("10.0.0."), (i % 256).cast("string"), F.lit(" GET"))
    ), "\n").alias("text"))
    began = time.monotonic()
    assert personal_data(rows).select(F.size("spans")).first()[0] == count
    assert time.monotonic() - began < 60


def test_card_numbers_with_a_blank_or_hyphen_after_every_digit(spark):
    # Public example numbers for tests.
    texts = [" ".join("4111111111111111"), "-".join("4111111111111111"), " ".join("4111111111111112")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r[0]: r[1] for r in personal_data(rows).select("doc_id", span_list(F.col("spans"))).collect()}
    assert got == {0: "card:0:31", 1: "card:0:31", 2: ""}


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    make = lambda bad: " ".join(rng.choice(["word", "text", "line", "more"]) + ("###" if bad else "") for _ in range(40))
    rows = [(i, make(i % 3 == 0)) for i in range(300)] + [(300, None), (None, "")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)] + [(5, None)], "doc_id bigint, label int")
    scores = {r["doc_id"]: r for r in quality_scores(documents, labels).collect()}
    assert len(scores) == 302
    assert all(0 <= r["score"] <= 1 for r in scores.values())
    assert all(scores[i]["predicted"] == int(i % 3 != 0) for i in range(200, 300))


def test_empty_tables(spark, documents):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id bigint, text string")
    for result in (
        benchmark_hits(empty, items), benchmark_hits(documents, items).where("contaminated"),
        exact_duplicates(empty), near_duplicates(empty), remove_repeated(empty), mix_sources(empty),
        personal_data(empty), quality_scores(empty, empty.select("doc_id", "label")),
    ):
        assert result.count() == 0


def test_weakly_similar_documents_form_no_cluster(spark, monkeypatch):
    import numpy as np

    from paddock.llm import near_duplicates as near

    # Invented texts: pairs of all have 30% of their shingles in common, but for planted near copies.
    rng = random.Random(7)
    prose = lambda n: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(10**6)}" for _ in range(n))
    shared = prose(100)
    texts = [f"{shared} {prose(110)}" for _ in range(600)]
    texts += [t + " end" for t in texts[:20]] + [f"{t} more" for t in texts[10:20]]
    sets = near.shingle_sets([t.encode() for t in texts], 3)
    signatures = [near.signature(s) for s in sets]
    table = spark.createDataFrame(list(enumerate(map(bytearray, signatures))), "doc bigint, signature binary")
    want = {frozenset({i, 600 + i} | ({610 + i} if i > 9 else set())) for i in range(20)}
    for size in (4096, 7):  # under few keys, and with every key cut into blocks
        monkeypatch.setattr(near, "BLOCK_SIGNATURES", size)
        found = near._clusters(table, near.most_apart(85)).groupBy("cluster").agg(F.collect_set("doc").alias("docs"))
        assert {frozenset(r["docs"]) for r in found.collect()} == want
    # The documents do meet under common keys.
    keys = near.chunk_keys(np.frombuffer(b"".join(signatures), dtype=np.uint8).reshape(len(texts), -1))
    assert np.unique(keys, return_counts=True)[1].max() > 3


def test_near_duplicates_in_small_blocks(documents, texts, monkeypatch):
    from paddock.llm import near_duplicates as near

    monkeypatch.setattr(near, "BLOCK_SIGNATURES", 2)
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 150)
    want = brute.near_duplicates(texts, 3, 85)
    for r in near_duplicates(documents, 3, 85).collect():
        assert (r["n_shingles"], r["component_id"]) == want[r["doc_id"]]
