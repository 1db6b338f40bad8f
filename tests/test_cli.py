"""Command-line jobs: argument checks, refusal to overwrite, written reports."""

import os

from paddock import cli
from paddock.sources import read_result_lines
from tests.helpers import raw_line


def _write_lines(folder, lines):
    os.makedirs(folder)
    with open(f"{folder}/results_2020.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


LINES = [
    raw_line({"race_date": "2020-01-0%d" % d, "race_id": f"r{d}", "pos": "1", "horse": "Alba",
              "age": "3", "weight": "120", "jockey": "Ana", "trainer": "Tor", "prize": "€10",
              "rating": "80", "sire": "Oak"})
    for d in (1, 2, 3)
]


def test_bad_arguments_exit_2(spark):
    assert cli.main([], spark) == 2
    assert cli.main(["top-raced-horses", "only-input"], spark) == 2
    assert cli.main(["no-such-job", "a", "b"], spark) == 2
    assert cli.main(["top-raced-horses", "a", "b", "c"], spark) == 2


def test_report_written_and_not_overwritten(spark, scratch):
    _write_lines(f"{scratch}/in", LINES)
    assert cli.main(["top-earning-horses", f"{scratch}/in", f"{scratch}/out"], spark) == 0
    text = spark.read.text(f"{scratch}/out").collect()
    assert [r.value for r in text] == ["Top 10 Caballos con más ganancias (CLP):", "Alba\t32730"]
    assert cli.main(["top-earning-horses", f"{scratch}/in", f"{scratch}/out"], spark) == 1


def test_partnership_wins_then_ranking(spark, scratch):
    _write_lines(f"{scratch}/in", LINES)
    assert cli.main(["partnership-wins", f"{scratch}/in", f"{scratch}/tallies"], spark) == 0
    assert cli.main(["partnership-ranking", f"{scratch}/tallies", f"{scratch}/ranked"], spark) == 0
    ranked = [r.value for r in spark.read.text(f"{scratch}/ranked").collect()]
    assert ranked == ["HORSE_JOCKEY:Alba - Ana\t3", "TRAINER_JOCKEY:Tor - Ana\t3"]


def test_all_reports(spark, scratch):
    _write_lines(f"{scratch}/in", LINES)
    assert cli.main(["all-reports", f"{scratch}/in", f"{scratch}/reports"], spark) == 0
    streaks = [r.value for r in spark.read.text(f"{scratch}/reports/streak_winners").collect()]
    assert streaks == [
        "Alba\tMaxConsecutive:3 TotalWins:3 Age:3 AvgWeight:120.0 MainJockey:Ana "
        "MainTrainer:Tor AvgRating:80.0"
    ]


def test_read_result_lines_keeps_carriage_returns(spark, scratch):
    os.makedirs(f"{scratch}/in/2021")
    with open(f"{scratch}/in/2021/results.csv", "w", encoding="utf-8", newline="") as f:
        f.write("a,b\r\n\nc,,\n")
    got = read_result_lines(spark, f"{scratch}/in").collect()
    assert [r.line for r in got] == ["a,b\r", "", "c,,"]
    assert {r.file_name for r in got} == {"results.csv"}
