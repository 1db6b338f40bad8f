"""A horse holding most rows is split over many tasks and still gives exact runs."""

import random
from datetime import date, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.operators.runs import SEGMENT, range_segments
from paddock.plans import results, stats
from tests.helpers import named

FIELDS = ["race_date", "race_id", "pos", "horse", "age", "weight", "jockey", "trainer", "prize", "rating", "sire"]


@pytest.fixture(autouse=True)
def small_partitions(spark):
    """Keep every range partition: on tiny inputs adaptive execution would merge
    them into one, while at scale they stay near the advisory partition size."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


@pytest.fixture(scope="module")
def hot_table():
    """Invented results: horse H runs thousands of times, with doubles and copies."""
    rng = random.Random(7)
    rows = []
    day_no = 0
    for i in range(4000):
        if rng.random() > 0.1:
            day_no += 1
        day = (date(2010, 1, 1) + timedelta(days=day_no)).isoformat()
        pos = "1" if rng.random() < 0.8 else rng.choice(["2", "PU", "01"])
        row = (day, f"r{i % 37}", pos, "H", "4", rng.choice(["130", "9-7"]), rng.choice(["", "Ana", "Bo"]),
               "Tor", "", rng.choice(["", "70"]), "Oak")
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    for i in range(300):
        rows.append((f"2021-01-{1 + i % 28:02d}", f"q{i}", rng.choice(["1", "2"]), f"G{i % 7}", "3",
                     "120", "Cy", "Uma", "", "60", "Elm"))
    rng.shuffle(rows)
    return rows


def brute_dates(rows):
    wins = {}
    for r in rows:
        d = dict(zip(FIELDS, r))
        if d["pos"] == "1" and d["horse"]:
            key = "|".join(d[f] for f in ["race_date", "race_id", "age", "weight", "jockey", "trainer", "rating"])
            wins.setdefault(d["horse"], []).append((key, d["race_date"]))
    out = {}
    for horse, ws in wins.items():
        ws.sort()
        best = run = 0
        prev = None
        for _, date in ws:
            run = 1 if prev is not None and date == prev else run + 1
            best = max(best, run)
            prev = date
        out[horse] = (len(ws), best)
    return out


def brute_losses(rows):
    starts = {}
    for r in rows:
        d = dict(zip(FIELDS, r))
        if d["horse"]:
            starts.setdefault(d["horse"], []).append((d["race_date"], d["race_id"], d["pos"] != "1"))
    out = {}
    for horse, ss in starts.items():
        ss.sort()
        best = run = 0
        for _, _, lost in ss:
            run = 0 if lost else run + 1
            best = max(best, run)
        out[horse] = (len(ss), sum(1 for s in ss if not s[2]), best)
    return out


def test_hot_horse_spans_segments(spark, hot_table):
    wins = results.horse_wins(named(spark, hot_table))
    segs = range_segments(wins, "horse", ["win_order", "race_date"])
    assert segs.where(F.col("horse") == "H").select(SEGMENT).distinct().count() > 2


def test_longest_runs_exact_under_skew(spark, hot_table):
    got = {r.horse: (r.total_wins, r.max_consecutive)
           for r in results.longest_win_streak(named(spark, hot_table)).collect()}
    assert got == brute_dates(hot_table)


def test_consecutive_winners_profile_under_skew(spark, hot_table):
    got = {r.horse: r for r in results.consecutive_winners(named(spark, hot_table)).collect()}
    want = {h: v for h, v in brute_dates(hot_table).items() if v[1] >= 3}
    assert {h: (r.total_wins, r.max_consecutive) for h, r in got.items()} == want
    wins = sorted(
        ("|".join(d[f] for f in ["race_date", "race_id", "age", "weight", "jockey", "trainer", "rating"]), d)
        for d in (dict(zip(FIELDS, r)) for r in hot_table)
        if d["horse"] == "H" and d["pos"] == "1"
    )
    hot = got["H"]
    assert hot.has_profile == (wins[0][1]["rating"] != "")
    if hot.has_profile:
        jockeys = [d["jockey"] for _, d in wins if d["jockey"]]
        assert hot.main_jockey == jockeys[0]
        weights = [float(d["weight"]) for _, d in wins if d["weight"] == "130"]
        assert hot.avg_weight == round(sum(weights) / len(weights), 1)


def test_losses_runs_exact_under_skew(spark, hot_table):
    got = {r.horse: (r.starts, r.wins, r.max_consecutive)
           for r in results.streaks_broken_by_losses(named(spark, hot_table), min_streak=1).collect()}
    assert got == {h: v for h, v in brute_losses(hot_table).items() if v[2] >= 1}


def test_running_earnings_exact_under_skew(spark):
    # Invented rows: one horse with thousands of paid runs, some sharing a date.
    rng = random.Random(11)
    rows = [
        (f"2019-{1 + rng.randrange(12):02d}-{1 + rng.randrange(28):02d}", f"r{rng.randrange(50)}",
         "2", "H" if i % 10 else f"G{i % 3}", "4", "130", "Ana", "Tor", f"£{rng.randrange(500)}", "70", "Oak")
        for i in range(3000)
    ]
    got = {r.runner_id: (r.race_no, r.running_clp)
           for r in stats.cumulative_earnings_by_horse(named(spark, rows)).collect()}
    want = {}
    by_horse = {}
    for runner_id, r in enumerate(rows):
        by_horse.setdefault(r[3], []).append((r[0], r[1], runner_id, int(r[8][1:]) * 1278))
    for runs in by_horse.values():
        total = 0
        for n, (_, _, runner_id, clp) in enumerate(sorted(runs), start=1):
            total += clp
            want[runner_id] = (n, total)
    assert got == want


def test_numbering_within_a_hot_group(spark):
    from paddock.operators.runs import number_within

    rng = random.Random(3)
    rows = [("big" if i % 4 else f"k{i % 7}", rng.randrange(100), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "grp string, score long, id long")
    order = [-F.col("score"), "id"]
    got = {r.id: r.n for r in number_within(df, "grp", order, "n").collect()}
    big = sorted((r for r in rows if r[0] == "big"), key=lambda r: (-r[1], r[2]))
    assert [got[r[2]] for r in big] == list(range(1, len(big) + 1))


# Invented win histories: per horse, a list of (day offset, copies).
histories = st.dictionaries(
    st.sampled_from(["H", "I", "J"]),
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 3)), min_size=1, max_size=60),
    min_size=1,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories)
def test_segmented_runs_match_brute_force(spark, history):
    rows = []
    for horse, wins in history.items():
        for n, (day, copies) in enumerate(wins):
            d = (date(2015, 1, 1) + timedelta(days=day)).isoformat()
            rows += [(d, f"r{n % 5}", "1", horse, "4", "130", "Ana", "Tor", "", "70", "Oak")] * copies
    got = {r.horse: (r.total_wins, r.max_consecutive)
           for r in results.longest_win_streak(named(spark, rows)).collect()}
    assert got == brute_dates(rows)
