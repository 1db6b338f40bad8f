"""Hand-derived results on small invented tables."""

import pytest

from paddock.plans import jobs, results
from tests.helpers import lines_table, named, raw_line

# Invented results: race_date, race_id, pos, horse, age, weight, jockey,
# trainer, prize, rating, sire.
EXAMPLE = [
    ("2020-01-01", "r1", "1", "Alba", "3", "120", "Ana", "Tor", "£100", "80", "Oak"),
    ("2020-02-01", "r2", "5", "Alba", "3", "121", "Ana", "Tor", "", "81", "Oak"),
    ("2020-03-01", "r3", "1", "Alba", "3", "121", "Bo", "Tor", "€100", "-", "Oak"),
    ("2021-01-01", "r4", "1", "Alba", "4", "9-7", "Bo", "Uma", "50.5", "85", "Oak"),
    ("2020-01-01", "r1", "2", "Brio", "4", "130", "Cy", "Uma", "£40", "70", "Oak"),
    ("2020-04-01", "r5", "1", "Brio", "4", "130", "Cy", "Uma", "n/a", "", "Oak"),
    ("2020-05-01", "r6", "1", "Brio", "4", "131", "Cy", "Uma", "£10", "72", "Oak"),
    ("2020-06-01", "r7", "1", "Brio", "4", "132", "", "Uma", "£10", "74", "Oak"),
    ("2020-07-01", "r8", "1", "Cielo", "10", "140", "Ana", "", "€1", "60", "Pine"),
    ("2020-08-01", "r9", "1", "Cielo", "10", "140", "Ana", "", "€1", "60", "Pine"),
    ("2020-08-01", "r10", "1", "Cielo", "10", "140", "Ana", "", "€1", "60", "Pine"),
    ("2020-09-01", "r11", "1", "Cielo", "10", "140", "Ana", "", "€1", "60", "Pine"),
    ("2020-01-01", "r1", "PU", "Duna", "2", "110", "Bo", "Tor", "-", "", ""),
    ("2020-10-01", "r12", "1", "", "2", "110", "Bo", "Tor", "£5", "50", "Pine"),
]


@pytest.fixture(scope="module")
def example(spark):
    return named(spark, EXAMPLE)


def test_ranked_combinations(example):
    ranked = results.ranked_combinations(results.winning_combinations(example))
    got = [(r.rank, r.combo, r.wins) for r in ranked.orderBy("rank").collect()]
    assert got == [
        (1, "HORSE_JOCKEY:Cielo - Ana", 4),
        (2, "HORSE_JOCKEY:Alba - Bo", 2),
        (3, "HORSE_JOCKEY:Brio - Cy", 2),
        (4, "TRAINER_JOCKEY:Tor - Bo", 2),
        (5, "TRAINER_JOCKEY:Uma - Cy", 2),
        (6, "HORSE_JOCKEY:Alba - Ana", 1),
        (7, "TRAINER_JOCKEY:Tor - Ana", 1),
        (8, "TRAINER_JOCKEY:Uma - Bo", 1),
    ]


def test_top_raced_keeps_one_horse_per_count(example):
    got = [(r.rank, r.horse, r.races) for r in results.top_raced_horses(example).collect()]
    assert sorted(got) == [(1, "Cielo", 4), (2, "Duna", 1)]


def test_top_earning_horses(example):
    got = [(r.rank, r.horse, r.earnings_clp) for r in results.top_earning_horses(example).collect()]
    assert sorted(got) == [(1, "Alba", 301439), (2, "Brio", 76680), (3, "Cielo", 4364), (4, "Duna", 0)]


def test_most_prolific_sires(example):
    got = sorted((r.rank, r.sire, r.offspring) for r in results.most_prolific_sires(example).collect())
    assert got == [(1, "Oak", 2), (2, "Pine", 1)]


def test_wins_by_age_and_best_age(example):
    got = sorted((r.age, r.wins) for r in results.wins_by_age(example).collect())
    assert got == [("10", 4), ("2", 1), ("3", 2), ("4", 4)]
    assert [tuple(r) for r in results.most_winning_age(example).collect()] == [("10", 4)]


def test_consecutive_winners(example):
    got = {r.horse: r.asDict() for r in results.consecutive_winners(example).collect()}
    assert set(got) == {"Alba", "Brio"}
    alba = got["Alba"]
    assert (alba["max_consecutive"], alba["total_wins"], alba["has_profile"]) == (3, 3, True)
    assert (alba["age"], alba["avg_weight"], alba["main_jockey"]) == ("3", 120.5, "Ana")
    assert (alba["main_trainer"], alba["avg_rating"]) == ("Tor", 82.5)
    brio = got["Brio"]
    assert (brio["max_consecutive"], brio["total_wins"], brio["has_profile"]) == (3, 3, False)
    assert brio["age"] is None and brio["main_jockey"] is None and brio["avg_rating"] is None


def test_streak_report_lines(spark):
    lines = [raw_line(dict(zip(["race_date", "race_id", "pos", "horse", "age", "weight", "jockey",
                                "trainer", "prize", "rating", "sire"], row))) for row in EXAMPLE]
    report = jobs.streak_winners_report(jobs.parsed_lines(lines_table(spark, lines)))
    got = [r.line for r in report.orderBy("line_no").collect()]
    assert got == [
        "Alba\tMaxConsecutive:3 TotalWins:3 Age:3 AvgWeight:120.5 MainJockey:Ana MainTrainer:Tor AvgRating:82.5",
        "Brio\tMaxConsecutive:3 TotalWins:3 ",
    ]


# (prize text, pesos)
PRIZES = [
    ("£100", 127800), ("€100", 109100), ("100", 127800), ("$100", 127800), ("-100", 127800),
    ("£€100", 109100), ("€0.5", 545), ("1.2.3", 1533), (".5", 639), ("5.", 6390),
    ("1e3", 16614), ('"£1', 1278), ("n/a", 0), ("..5", 0),
]


@pytest.mark.parametrize("prize,pesos", PRIZES)
def test_prize_conversion(spark, prize, pesos):
    from paddock.functions.money import prize_clp

    df = spark.createDataFrame([(prize,)], "prize string")
    assert df.select(prize_clp("prize")).first()[0] == pesos


@pytest.mark.parametrize(
    "dates,longest",
    [("ab", 2), ("abc", 3), ("aaa", 1), ("abbc", 2), ("aabc", 3), ("abccdef", 4)],
)
def test_streak_lengths(spark, dates, longest):
    rows = [(f"2020-01-0{ord(d) - 96}", f"r{i}", "1", "H", "3", "120", "J", "T", "", "80", "S")
            for i, d in enumerate(dates)]
    got = results.longest_win_streak(named(spark, rows)).first()
    assert (got.total_wins, got.max_consecutive) == (len(dates), longest)


def test_profile_cases(spark):
    rows = [
        ("2020-01-01", "r1", "1", "H", "3", "120", "", "T", "", "80", "S"),
        ("2020-01-02", "r2", "1", "H", "3", "120", "Bo", "T", "", "80", "S"),
        ("2020-01-03", "r3", "1", "H", "3", "120", "Cy", "T", "", "80", "S"),
        ("2020-01-04", "r4", "1", "H", "3", "121", "Cy", "T", "", "80", "S"),
    ]
    got = results.consecutive_winners(named(spark, rows)).first()
    assert (got.avg_weight, got.main_jockey) == (120.3, "Bo")


def test_first_win_in_text_order(spark):
    # Race 10 sorts before race 1 on the same date: the pipe follows the digits.
    rows = [
        ("2020-01-01", "1", "1", "H", "3", "120", "J", "T", "", "80", "S"),
        ("2020-01-01", "10", "1", "H", "4", "120", "J", "T", "", "80", "S"),
        ("2020-01-02", "2", "1", "H", "3", "120", "J", "T", "", "80", "S"),
        ("2020-01-03", "3", "1", "H", "3", "120", "J", "T", "", "80", "S"),
    ]
    got = results.consecutive_winners(named(spark, rows)).first()
    assert got.age == "4"
    assert got.max_consecutive == 3


def test_losses_break_runs(spark):
    rows = [
        ("2020-01-01", "r1", "1", "H", "3", "", "", "", "", "", ""),
        ("2020-01-02", "r2", "1", "H", "3", "", "", "", "", "", ""),
        ("2020-01-02", "r2", "1", "H", "3", "", "", "", "", "", ""),
        ("2020-01-03", "r3", "3", "H", "3", "", "", "", "", "", ""),
        ("2020-01-04", "r4", "1", "H", "3", "", "", "", "", "", ""),
        ("2020-01-05", "r5", "1", "H", "3", "", "", "", "", "", ""),
        ("2020-01-05", "r5", "2", "H", "3", "", "", "", "", "", ""),
        ("2020-01-06", "r6", "1", "H", "3", "", "", "", "", "", ""),
    ]
    got = results.streaks_broken_by_losses(named(spark, rows)).first()
    assert (got.starts, got.wins, got.max_consecutive) == (8, 6, 3)
