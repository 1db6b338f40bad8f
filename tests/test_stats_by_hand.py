"""Statistics on a few invented results whose answers are worked out by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from paddock.plans import approx, network, quality, ratings, stats
from paddock.plans.jobs import run_partnership_wins
from tests.helpers import lines_table, named, raw_line, rows_of

ROWS = [
    # race_date, race_id, pos, horse, age, weight, jockey, trainer, prize, rating, sire
    ("2020-01-01", "1", "1", "Ada", "3", "120", "Jo", "Tim", "£100", "80", "Sun"),
    ("2020-01-01", "1", "2", "Bel", "3", "120", "Kim", "Tim", "€10", "90", "Sun"),
    ("2020-12-31", "2", "1", "Ada", "3", "120", "Jo", "Uma", "£50", "85", "Sun"),
    ("2021-01-01", "3", "01", "Bel", "4", "120", "Jo", "Uma", "n/a", "85", "Moon"),
    ("2021-01-01", "3", "1", "Cy", "4", "120", "Jo", "Uma", "", "70", "Moon"),
    ("not a date", "4", "99999999999", "Cy", "4", "120", "Jo", "", "", "-", ""),
]


def test_strike_rates(spark):
    rows = {r["jockey"]: r.asDict() for r in stats.jockey_strike_rates(named(spark, ROWS)).collect()}
    assert rows["Jo"]["wins"] == 3 and rows["Kim"]["wins"] == 0
    trainers = {r["trainer"]: r["wins"] for r in stats.trainer_strike_rates(named(spark, ROWS)).collect()}
    assert trainers["Tim"] == 1 and trainers["Uma"] == 2


def test_jockey_recent_form(spark):
    # 2020-12-31 is the 365th day after 2020-01-01 (a leap year), 2021-01-01 the 366th.
    assert rows_of(stats.jockey_recent_form(named(spark, ROWS)).collect()) == rows_of([
        ("Jo", date(2020, 1, 1), 0, 0), ("Kim", date(2020, 1, 1), 0, 0),
        ("Jo", date(2020, 12, 31), 1, 1), ("Jo", date(2021, 1, 1), 1, 1),
    ])


def test_course_going_win_rates(spark):
    odds = F.when(F.col("horse") == "Ada", "2.5").when(F.col("horse") == "Bel", "2.50").otherwise("10")
    rows = named(spark, ROWS).withColumns({"course": F.lit("Ayr"), "going": F.lit("Soft"), "dec_odds": odds})
    # Favourites: both of race 1, one each of 2, 3 and 4. Top rated: Bel, Ada, Bel.
    assert rows_of(stats.course_going_win_rates(rows).collect()) == rows_of(
        [("Ayr", "Soft", 5, 2, 0.4, 3, 1, 1 / 3)]
    )


def test_draws_of_any_length(spark):
    rows = named(spark, ROWS[:3]).withColumns({
        "race_type": F.lit("Flat"), "course": F.lit("Ayr"),
        "draw": F.when(F.col("horse") == "Bel", "99999999999").otherwise("01234"),
    })
    assert rows_of(stats.draw_bias_by_course(rows).collect()) == [("Ayr", 1234, 2, 2, 1.0)]


def test_a_name_with_a_tab_keeps_its_wins(spark, scratch):
    line = raw_line({"race_date": "2020-01-01", "pos": "1", "horse": "A\tB", "jockey": "Jo", "trainer": "Tim"})
    counts = run_partnership_wins(lines_table(spark, [line]), f"{scratch}/out")
    assert "HORSE_JOCKEY:A\tB - Jo" in {r[0] for r in counts.collect()}


def test_small_groups_are_counted_within_a_tenth(spark):
    rows = spark.range(100_000).select(
        F.concat(F.lit("s"), (F.col("id") % 20_000).cast("string")).alias("sire"), F.col("id").cast("string").alias("horse")
    )
    off = approx.approx_offspring_per_sire(rows).where("abs(offspring_estimate - 5) > 0.5")
    assert off.count() == 0


def test_one_component_with_nearly_all_vertices(spark):
    rows = named(spark, [("2020-01-01", str(i), "1", f"h{i}", "3", "1", "Jo", f"t{i % 7}") for i in range(300)]
                 + [("2020-01-01", "x", "1", "alone", "3", "1", "Kim", "")])
    found = network.partnership_components(rows)
    sizes = {r["component"]: r["size"] for r in found.collect()}
    assert sorted(sizes.values()) == [2, 308]
    plan = network.partnership_edges(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in plan


def test_overlong_position_counts_as_unplaced(spark):
    places = {r["horse"]: r["place"] for r in ratings.race_orders(named(spark, [
        ("2020-01-01", "1", "1", "Ada"), ("2020-01-01", "1", "99999999999", "Bel"),
    ])).collect()}
    assert places == {"Ada": 1, "Bel": None}


def test_wins_per_race_date(spark):
    found = {str(r[0]): r["wins"] for r in quality.wins_per_race_date(named(spark, ROWS)).collect()}
    assert found["2020-01-01"] == 1 and found["2021-01-01"] == 1


# What each analysis returns for ROWS. A pound is 1278 pesos, a euro 1091; "01" is not a win.
BY_HAND = [
    (stats.distinct_winners_per_jockey, [("Jo", 3, 2)]),
    (stats.partnership_wins_per_year, [
        ("2020", "HORSE_JOCKEY:Ada - Jo", 2), ("2020", "TRAINER_JOCKEY:Tim - Jo", 1),
        ("2020", "TRAINER_JOCKEY:Uma - Jo", 1), ("2021", "HORSE_JOCKEY:Cy - Jo", 1),
        ("2021", "TRAINER_JOCKEY:Uma - Jo", 1),
    ]),
    (stats.partnership_strike_rates, [
        ("HORSE_JOCKEY:Ada - Jo", 2, 2, 1.0), ("HORSE_JOCKEY:Bel - Jo", 1, 0, 0.0), ("HORSE_JOCKEY:Bel - Kim", 1, 0, 0.0),
        ("HORSE_JOCKEY:Cy - Jo", 2, 1, 0.5), ("TRAINER_JOCKEY:Tim - Jo", 1, 1, 1.0),
        ("TRAINER_JOCKEY:Tim - Kim", 1, 0, 0.0), ("TRAINER_JOCKEY:Uma - Jo", 3, 2, 2 / 3),
    ]),
    (stats.earnings_by_sire, [("Sun", 150 * 1278 + 10910, 3, 2), ("Moon", 0, 1, 1)]),
    (stats.earnings_by_jockey, [("Jo", 150 * 1278, 3), ("Kim", 10910, 1)]),
    (stats.winning_offspring_per_sire, [("Sun", 2, 1, 0.5), ("Moon", 2, 1, 0.5)]),
    (stats.wins_by_age_per_year, [("2020", "3", 2), ("2021", "4", 1)]),
    (stats.most_raced_horse_per_year, [("2020", "Ada", 2), ("2021", "Bel", 1), ("2021", "Cy", 1), ("not ", "Cy", 1)]),
    (stats.age_win_share, [("3", 3, 2, 2 / 3), ("4", 3, 1, 1 / 3)]),
    (stats.top_earners_per_sire, [("Sun", 1, "Ada", 150 * 1278), ("Sun", 2, "Bel", 10910), ("Moon", 1, "Bel", 0)]),
    (stats.horse_career_summary, [
        ("Ada", 2, 2, 150 * 1278, "2020-01-01", "2020-12-31", 2), ("Bel", 2, 0, 10910, "2020-01-01", "2021-01-01", 0),
        ("Cy", 2, 1, 0, "2021-01-01", "not a date", 1),
    ]),
    (quality.prize_parse_outcomes, [("GBP", 2, 150 * 1278), ("EUR", 1, 10910), ("unreadable", 1, 0)]),
    (quality.horses_under_several_sires, [("Bel", ["Moon", "Sun"], 2, 2)]),
]


@pytest.mark.parametrize("analysis, want", BY_HAND, ids=[f.__name__ for f, _ in BY_HAND])
def test_by_hand(spark, analysis, want):
    assert rows_of(analysis(named(spark, ROWS)).collect()) == rows_of(want)


def test_repeats_and_name_variants(spark):
    win = ("2020-01-01", "1", "1", "Ada", "3", "120", "Jo", "Tim")
    rows = named(spark, [win, win, (*win[:3], "ADA", *win[4:]), ("2020-01-01", "2", *win[2:])])
    assert rows_of(quality.same_day_double_winners(rows).collect()) == [("Ada", "2020-01-01", 3, 2)]
    assert rows_of(quality.horse_name_case_variants(rows).collect()) == [("ada", ("ADA", "Ada"), 4)]
    assert rows_of(r[:2] for r in quality.runners_dedup(rows).collect()) == [(0, 2), (2, 1), (3, 1)]


def test_partners_of_given_horses(spark):
    horses = spark.createDataFrame([("Ada",), ("Bel",)], "horse string")
    # Tim and Uma trained one win each; Bel never won.
    assert rows_of(stats.modal_partners(named(spark, ROWS), horses).collect()) == rows_of(
        [("Ada", "Jo", 2, "Tim", 1), ("Bel", None, 0, None, 0)]
    )


def test_repeated_and_rejected_lines(spark):
    good = raw_line({"race_date": "2020-01-01", "pos": "1"})
    lines = lines_table(spark, [good, " ", good, "a,b", raw_line({"horse": "horse"})])
    assert rows_of(quality.duplicate_result_lines(lines).collect()) == [(good, 2, 0, 1)]
    assert rows_of(quality.quarantine_summary(lines).collect()) == rows_of(
        [("f.csv", "accepted", 2), ("f.csv", "blank", 1), ("f.csv", "header", 1), ("f.csv", "short", 1)]
    )
