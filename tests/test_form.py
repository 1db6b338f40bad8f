"""Form lines and double bookings, by hand and against brute force."""

import random
from datetime import date

from pyspark.sql import functions as F

from paddock.plans import form, stats
from tests.helpers import named, rows_of


def row(day, race, pos, horse, jockey="Jo"):
    return (day, race, pos, horse, "3", "120", jockey, "Tim", "", "", "")


def test_last_run_by_hand(spark):
    rows = [
        row("2020-01-01", "1", "2", "Ada"), row("2020-01-01", "2", "1", "Ada"), row("2020-01-05", "3", "", "Ada"),
        row("2020-01-05", "3", "", "Ada"), row("2020-02-30", "4", "1", "Ada"), row("2020-01-07", "5", "PU", "Ada"),
        row("2020-01-06", "5", "1", ""), row("2020-01-06", "5", "1", "ada"),
    ]
    first, day = (None,) * 4, date(2020, 1, 1)
    assert rows_of(form.last_run_before_each_race(named(spark, rows)).collect()) == rows_of([
        (0, *first), (1, *first), (2, day, 0, "2", 4), (3, day, 0, "2", 4), (5, date(2020, 1, 5), 2, None, 2), (7, *first),
    ])


def test_last_run_of_a_horse_with_a_third_of_all_rows(spark):
    rng = random.Random(9)
    day = lambda: date(2020, rng.randint(1, 12), rng.randint(1, 28)).isoformat()
    rows = [row(day(), str(i), str(i % 9), "Hot" if i % 3 == 0 else f"h{i % 200}") for i in range(3000)]
    careers = {}
    for i, r in enumerate(rows):
        careers.setdefault(r[3], []).append((r[0], i, r[2]))
    want = {}
    for own in careers.values():
        for at, i, _ in own:
            last = max((d for d, _, _ in own if d < at), default=None)
            want[i] = min((j, p) for d, j, p in own if d == last) if last else (None, None)
    got = form.last_run_before_each_race(named(spark, rows)).collect()
    assert {r["runner_id"]: (r["last_runner_id"], r["last_pos"]) for r in got} == want


def test_jockeys_booked_twice_by_hand(spark):
    times = {
        # race: off time and race time; invented to touch, overlap and miss each other.
        "a": ("11:00", "5:00.5"), "b": ("11:05", "1:00"), "c": ("10:59", ""), "d": ("10:58", "99999:00"),
        "e": ("12:00", "1:00"), "f": ("12:01", "1:60"), "g": ("13:00", "90:00"), "h": ("1:00", "x"), "i": ("12:30", "45:00"),
    }
    rows = [row("2020-01-01", race, "1", f"h{race}{n}") for race in times for n in range(2)]
    rows += [row("2020-01-02", "a", "1", "z"), row("2020-01-01", "b", "1", "y", "Kim"), row("2020-01-01", "", "1", "x")]
    pick = lambda n: F.coalesce(*[F.when(F.col("race_id") == r, t[n]) for r, t in times.items()], F.lit(""))
    table = named(spark, rows).withColumns({"off_time": pick(0), "race_time": pick(1)})
    day = date(2020, 1, 1)
    assert rows_of(form.jockeys_booked_twice(table).collect()) == rows_of([
        ("Jo", day, "a", "b", 0.5), ("Jo", day, "c", "d", 0.0), ("Jo", day, "e", "f", 0.0), ("Jo", day, "h", "i", 0.0),
    ])


def test_odds_before_a_line_separator_do_not_count(spark):
    # Invented odds; the second ends in U+2028.
    table = named(spark, [row("2020-01-01", "1", "1", "Ada"), row("2020-01-01", "1", "2", "Bel")])
    table = table.withColumns({
        "dec_odds": F.when(F.col("horse") == "Ada", "6.0").otherwise("5.0 "), "race_type": F.lit("Flat"),
        "course": F.lit("Ayr"), "going": F.lit("Soft"),
    })
    assert stats.favourite_win_rates(table).first()["favourite_wins"] == 1
    assert stats.course_going_win_rates(table).first()["favourite_wins"] == 1


def test_career_survival_by_hand(spark):
    # Lengths 0, 10 and 10 ended, 20 is open; the horse over jumps ended after 5 days.
    careers = {"a": (1, 1), "b": (1, 11), "c": (2, 12), "e": (3, 8)}
    rows = [row(f"2020-01-{day:02}", "1", "1", horse) for horse, days in careers.items() for day in days]
    rows += [row("2021-01-11", "1", "1", "d"), row("2021-01-31", "1", "1", "d"), row("x", "1", "1", "b"), row("2020-05-01", "1", "1", "")]
    table = named(spark, rows).withColumn("race_type", F.when(F.col("horse") == "e", "Hurdle").otherwise("Flat"))
    assert rows_of(form.career_survival(table).collect()) == rows_of([
        ("Flat", 0, 4, 1, 0.75), ("Flat", 10, 3, 2, 0.25), ("Hurdle", 5, 1, 1, 0.0),
    ])
