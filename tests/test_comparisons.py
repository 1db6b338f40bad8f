"""Comparisons and repaired lines on a few invented results, worked out by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from paddock.plans import comparisons, ingest
from tests.helpers import lines_table, named, raw_line, rows_of

ROWS = [
    # race_date, race_id, pos, horse, age, weight, jockey, trainer, prize, rating, sire
    ("2020-01-01", "1", "1", "Ada", "3", "", "Jo", "Tim", "£100"),
    ("2020-01-01", "1", "2", "Bel", "3", "", "Kim", "", "£300"),
    ("2020-02-01", "2", "2", "Ada", "4", "", "Jo", "Tim", ""),
    ("2020-02-30", "2", "1", "Cy", "4", "", "", "Tim", "£50"),
]


def test_wins_against_the_market(spark):
    odds = F.when(F.col("horse") == "Bel", "6.0").when(F.col("horse") == "Cy", "0").otherwise("2")
    rows = named(spark, ROWS).withColumn("dec_odds", odds)
    # Race 1: 1/2 against 1/6, so 3/4 and 1/4. Race 2: Cy has no usable odds, so Ada's chance is 1.
    assert rows_of(comparisons.partnership_wins_vs_expected(rows).collect()) == rows_of([
        ("HORSE_JOCKEY:Ada - Jo", 2, 1, 1.75, 1 / 1.75), ("TRAINER_JOCKEY:Tim - Jo", 2, 1, 1.75, 1 / 1.75),
        ("HORSE_JOCKEY:Bel - Kim", 1, 0, 0.25, 0.0),
    ])


def test_prize_concentration(spark):
    found = comparisons.prize_concentration_by_season(named(spark, ROWS)).collect()
    # Horses earned 100 and 300 pounds: (-1 * 100 + 1 * 300) / (2 * 400) = 1/4.
    assert rows_of(found) == rows_of([
        (2020, "horse", 2, 400 * 1278, 0.75, 0.25), (2020, "jockey", 2, 400 * 1278, 0.75, 0.25),
        (2020, "trainer", 1, 100 * 1278, 1.0, 0.0),
    ])


def test_cube_subtotals(spark):
    cube = comparisons.results_cube(named(spark, ROWS)).collect()
    by_key = {tuple(r[:4]): tuple(r[4:]) for r in cube}
    assert len(by_key) == len(cube)
    assert by_key[None, None, None, None] == (4, 2, 3, 2, 1, 450 * 1278)
    assert by_key["", None, None, None] == (1, 1, 1, 0, 1, 50 * 1278)
    assert by_key["2020", "", "", "3"] == (2, 1, 2, 2, 1, 400 * 1278)


@pytest.fixture()
def repaired(spark, scratch):
    # Invented lines, some deliberately broken.
    good = raw_line({"race_date": "2020-01-01", "pos": "1", "horse": '"Ada, the ""First"""', "weight": "9-7",
                     "prize": '"£3,245"', "age": "3", "rating": "-"})
    lines = ["", good, good + "\r", good.replace("2020-01-01", '"2020'), raw_line({"pos": "pos"}), good + ","]
    kept = ingest.repair_result_lines(lines_table(spark, lines), f"{scratch}/results", f"{scratch}/rejected")
    return kept.collect(), spark.read.parquet(f"{scratch}/rejected").collect()


def test_repaired_lines(repaired):
    kept, rejected = repaired
    assert [tuple(r) for r in kept] == [
        (1, date(2020, 1, 1), "x", "1", 'Ada, the ""First""', 3, 133, "x", "x", 4147110, None, "x")
    ]
    assert rows_of(rejected) == [(0, "width"), (3, "width"), (4, "header"), (5, "width")]


def test_an_unclosed_quote_rejects_the_line(spark):
    lines = lines_table(spark, [raw_line({"sire": '"Oak'}), raw_line({"sire": '"'}), raw_line({"sire": 'O"ak'})])
    reasons = [r.reason for r in ingest.repaired_lines(lines).orderBy("line_id").collect()]
    assert reasons == ["unclosed", "unclosed", None]


def test_lines_are_split_by_one_reading_of_the_pattern(spark, capsys):
    ingest.repaired_lines(lines_table(spark, [raw_line({"sire": "Oak"})])).explain()
    assert "regexp_replace" not in capsys.readouterr().out
