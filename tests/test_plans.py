"""Physical plans: no Python in the batch analyses, narrow scans, few shuffles."""

import os

import pytest

from paddock.plans import results, stats
from paddock.sources import named_results


@pytest.fixture(scope="module")
def runners(spark, data_dir):
    return named_results(spark.read.parquet(os.path.join(data_dir, "sf0.01", "runners.parquet")))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


ANALYSES = [
    results.winning_combinations, results.top_raced_horses, results.top_earning_horses,
    results.most_prolific_sires, results.wins_by_age, results.consecutive_winners,
    results.longest_win_streak, results.streaks_broken_by_losses, stats.horse_career_summary,
    stats.top_earners_per_sire, stats.winning_offspring_per_sire,
]


@pytest.mark.parametrize("analysis", ANALYSES, ids=lambda f: f.__name__)
def test_no_python_evaluation(runners, analysis):
    plan = _plan(analysis(runners))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_partnerships_scan_once_and_read_four_columns(runners):
    plan = _plan(results.winning_combinations(runners))
    assert plan.count("FileScan") == 1
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read.count(":") == 4


def test_streaks_window_by_segment_not_by_horse(runners):
    plan = _plan(results.longest_win_streak(runners))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_segment" in line for line in windows)
    assert "partial_collect_list" in plan
    # Collapse copies, segment by range, window per segment, fold per horse.
    assert plan.count("Exchange rangepartitioning") == 1
    assert plan.count("Exchange hashpartitioning") <= 3


def test_top_k_keeps_k_rows_per_task(runners):
    plan = _plan(results.top_earning_horses(runners))
    assert "TakeOrderedAndProject" in plan
