"""Ratings match a brute-force fit; models beat chance on held-out races."""

import math
import os

import pytest
from pyspark.sql import functions as F

from paddock.plans import models, ratings
from paddock.sources import named_results
from tests.helpers import named

# Invented races: (race_id, horse, pos).
RACES = [
    ("r1", "A", "1"), ("r1", "B", "2"), ("r1", "C", "3"), ("r1", "D", "PU"),
    ("r2", "B", "1"), ("r2", "A", "2"), ("r2", "E", "3"),
    ("r3", "A", "1="), ("r3", "C", "1="), ("r3", "D", "3"), ("r3", "E", "F"),
    ("r4", "C", "1"), ("r4", "D", "2"), ("r4", "D", "2"),
    ("r5", "E", "1"), ("r5", "A", "UR"),
]


def brute_force(races, iterations):
    """Plackett-Luce MM with a Gamma(2, 1) prior, written out loop by loop."""
    by_race = {}
    for race, horse, pos in races:
        digits = "".join(c for c in pos if c.isdigit()) if pos[:1].isdigit() else ""
        place = int(digits) if digits else None
        old = by_race.setdefault(race, {}).get(horse, "none")
        if old == "none" or (place is not None and (old is None or place < old)):
            by_race[race][horse] = place
    strength = {h: 1.0 for r in by_race.values() for h in r}
    for _ in range(iterations):
        won = dict.fromkeys(strength, 0)
        exposure = dict.fromkeys(strength, 0.0)
        for runners in by_race.values():
            placed = sorted((p, h) for h, p in runners.items() if p is not None)
            unplaced = [h for h, p in runners.items() if p is None]
            if len(runners) < 2 or not placed:
                continue
            order = [h for _, h in placed] + unplaced
            for t, (_, h) in enumerate(placed):
                left = order[t:]
                if len(left) < 2:
                    continue
                won[h] += 1
                total = sum(strength[x] for x in left)
                for x in left:
                    exposure[x] += 1.0 / total
        strength = {h: (1 + won[h]) / (1 + exposure[h]) for h in strength}
    return {h: math.log(s) for h, s in strength.items()}


def test_ratings_match_brute_force(spark):
    rows = [("2020-01-01", race, pos, horse, "", "", "", "", "", "", "") for race, horse, pos in RACES]
    got = ratings.plackett_luce_ratings(named(spark, rows), tolerance=1e-4)
    want = brute_force(RACES, 3000)
    got = {r.horse: r.rating for r in got.collect()}
    assert set(got) == set(want)
    for horse, rating in want.items():
        assert got[horse] == pytest.approx(rating, abs=5e-4)


@pytest.fixture(scope="module")
def runners(spark, data_dir):
    return named_results(spark.read.parquet(os.path.join(data_dir, "sf0.01", "runners.parquet")))


def test_weight_in_pounds(spark):
    df = spark.createDataFrame([("9-7",), ("133",), ("-",)], "w string")
    got = [r[0] for r in df.select(models.weight_in_pounds(F.col("w"))).collect()]
    assert got == [133.0, 133.0, None]


def test_form_uses_only_earlier_days(runners):
    feats = models.runner_features(runners)
    first = feats.groupBy("horse").agg(F.min("day").alias("day"))
    firsts = feats.join(first, ["horse", "day"])
    assert firsts.where(F.col("horse_starts") != 0).count() == 0


def _auc(rows):
    ranked = sorted(rows, key=lambda r: r[0])
    positives = sum(1 for _, y in ranked if y)
    negatives = len(ranked) - positives
    rank_sum = sum(i + 1 for i, (_, y) in enumerate(ranked) if y)
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_win_model_beats_chance_on_held_out_races(runners):
    scored = models.win_probability_model(runners).where(F.col("split") == "test")
    rows = [(r.p_win, r.won) for r in scored.collect()]
    assert len(rows) > 100
    assert _auc(rows) > 0.65
    base = sum(y for _, y in rows) / len(rows)

    def loss(p, y):
        return -math.log(p if y else 1 - p)

    assert sum(loss(p, y) for p, y in rows) < sum(loss(base, y) for _, y in rows)


def test_finishing_order_correlates_on_held_out_races(runners):
    scored = models.finishing_position_model(runners).where(
        (F.col("split") == "test") & F.col("place").isNotNull()
    )
    per_race = {}
    for r in scored.collect():
        per_race.setdefault(r.race_id, []).append((r.place, r.predicted_place))
    cors = []
    for pairs in per_race.values():
        if len(pairs) < 3:
            continue
        xs, ys = zip(*pairs)
        mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
        sx = math.sqrt(sum((x - mx) ** 2 for x in xs))
        sy = math.sqrt(sum((y - my) ** 2 for y in ys))
        if sx and sy:
            cors.append(sum((x - mx) * (y - my) for x, y in pairs) / (sx * sy))
    assert sum(cors) / len(cors) > 0.2


def test_segmented_races_match_brute_force(spark):
    rows = [("2020-01-01", race, pos, horse, "", "", "", "", "", "", "") for race, horse, pos in RACES]
    got = ratings.plackett_luce_ratings(named(spark, rows), tolerance=1e-4)
    want = brute_force(RACES, 3000)
    got = {r.horse: r.rating for r in got.collect()}
    for horse, rating in want.items():
        assert got[horse] == pytest.approx(rating, abs=5e-4)


def test_one_huge_race_split_over_tasks(spark):
    # Invented field: one race id shared by 300 runners, plus small races.
    import random

    rng = random.Random(5)
    races = [("big", f"H{i}", str(p) if p <= 250 else "PU") for i, p in
             enumerate(rng.sample(range(1, 301), 300))]
    races += [(f"s{j}", f"H{rng.randrange(300)}", str(k + 1)) for j in range(40) for k in range(3)]
    races = [r for i, r in enumerate(races) if (r[0], r[1]) not in {(x[0], x[1]) for x in races[:i]}]
    rows = [("2020-01-01", race, pos, horse, "", "", "", "", "", "", "") for race, horse, pos in races]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        got = ratings.plackett_luce_ratings(named(spark, rows), tolerance=1e-4)
        got = {r.horse: r.rating for r in got.collect()}
    finally:
        spark.conf.set(key, before)
    want = brute_force(races, 400)
    assert set(got) == set(want)
    for horse, rating in want.items():
        assert got[horse] == pytest.approx(rating, abs=5e-4)


def test_rating_steps_move_numbers_instead_of_names(spark, monkeypatch):
    class Seen(Exception):
        pass

    def look(stages):
        raise Seen(dict(stages.dtypes))

    monkeypatch.setattr(ratings, "race_segments", look)
    rows = [("2020-01-01", race, pos, horse) for race, horse, pos in RACES]
    with pytest.raises(Seen) as seen:
        ratings.plackett_luce_ratings(named(spark, rows))
    assert seen.value.args[0] == {"race_id": "bigint", "horse": "bigint", "won": "int", "_order": "int"}


def test_form_is_not_copied_to_every_task(spark, capsys):
    models.runner_features(named(spark, [("2020-01-01", "r1", "1", "A")])).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
