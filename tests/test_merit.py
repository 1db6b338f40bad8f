"""Unbeaten horses against comparing all pairs; speed figures by hand."""

import random

from pyspark.sql import functions as F

from paddock.plans import merit
from tests.helpers import named, rows_of


def row(day, pos, horse, age="3", prize=""):
    return (day, "1", pos, horse, age, "120", "Jo", "Tim", prize, "", "")


def test_unbeaten_profiles_equal_comparing_all_pairs(spark):
    rng = random.Random(6)
    rows = []
    for horse in range(400):
        year, age = rng.choice([2019, 2020]), str(rng.randint(2, 9))
        rows += [
            row(f"{year}-05-01", rng.choice(["1", "2"]), f"h{horse}", age, f"£{rng.randint(0, 30)}00")
            for _ in range(rng.randint(1, 9))
        ]
    rows += [row("2020-01-01", "1", "old", "x", "£999999"), row("2020-02-30", "1", "h1", "1"), row("2021-01-01", "PU", "lone")]
    horses = {}
    for day, _, pos, horse, age, _, _, _, prize, *_ in rows:
        if age != "x" and day != "2020-02-30":
            wins, clp, oldest = horses.get((int(day[:4]), horse), (0, 0, 0))
            horses[int(day[:4]), horse] = (wins + (pos == "1"), clp + 1278 * int(prize[1:] or 0), max(oldest, int(age)))
    beats = lambda a, b: a != b and a[0] >= b[0] and a[1] >= b[1] and a[2] <= b[2]
    want = [
        (*key, *own) for key, own in horses.items()
        if not any(year == key[0] and beats(other, own) for (year, _), other in horses.items())
    ]
    assert rows_of(merit.unbeaten_profiles(named(spark, rows)).collect()) == rows_of(want)
    assert len(want) > 4


def test_equal_horses_stay_together(spark):
    rows = [row("2020-01-01", "1", "Ada"), row("2020-01-01", "1", "Bel"), row("2020-01-01", "1", "Cat", "4")]
    assert {r["horse"] for r in merit.unbeaten_profiles(named(spark, rows)).collect()} == {"Ada", "Bel"}


def test_speed_figures_by_hand(spark):
    # Winners take 100 and 120 seconds, so par is 110; the second day is slow.
    times = {"a": "1:40", "b": "2:00.0", "c": "2:12", "d": "0:00", "e": "1:60", "f": "1:50"}
    rows = [row("2020-01-01", "1", "a"), row("2020-01-02", "1", "b"), row("2020-01-02", "2", "c"), row("2020-01-02", "1", "d"),
            row("2020-01-02", "1", "e"), row("2020-01-03", "2", "f")]
    clock = F.coalesce(*[F.when(F.col("horse") == h, t) for h, t in times.items()])
    table = named(spark, rows).withColumns({
        "race_time": clock, "course": F.lit("Ayr"), "race_type": F.lit("Flat"), "distance": F.lit("1m"),
    })
    assert rows_of(merit.speed_figures(table).collect()) == rows_of([
        (0, 110.0, 100 / 110, 100.0), (1, 110.0, 120 / 110, 100.0), (2, 110.0, 120 / 110, 100 * 120 / 132),
    ])
