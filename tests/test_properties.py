"""Properties that hold whatever the data: repeats, order and partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.plans import results, stats
from paddock.sources import named_results
from paddock.sources.counts import read_counts, write_counts
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def runners(spark, data_dir):
    return named_results(spark.read.parquet(os.path.join(data_dir, "sf0.01", "runners.parquet")))


def _twice(df):
    return df.unionByName(df)


def test_duplicating_input_doubles_counts(runners):
    for analysis, key, metric in [
        (results.winning_combinations, "combo", "wins"),
        (results.wins_by_age, "age", "wins"),
    ]:
        once = {r[key]: r[metric] for r in analysis(runners).collect()}
        twice = {r[key]: r[metric] for r in analysis(_twice(runners)).collect()}
        assert twice == {k: 2 * v for k, v in once.items()}
    once = {r.horse: r.earnings_clp for r in results.horse_earnings(runners).collect()}
    twice = {r.horse: r.earnings_clp for r in results.horse_earnings(_twice(runners)).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}


def test_duplicating_input_keeps_offspring(runners):
    once = rows_of(results.most_prolific_sires(runners).collect())
    assert rows_of(results.most_prolific_sires(_twice(runners)).collect()) == once


def test_ranking_is_a_permutation(runners):
    counts = results.winning_combinations(runners)
    ranked = results.ranked_combinations(counts).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    assert rows_of((r.combo, r.wins) for r in ranked) == rows_of(counts.collect())
    keys = [(-r.wins, r.combo.encode()) for r in ranked]
    assert keys == sorted(keys)


def test_streaks_bounded_by_wins(runners):
    for r in results.longest_win_streak(runners).collect():
        assert 1 <= r.max_consecutive <= r.total_wins


def test_order_and_partitioning_do_not_matter(spark, runners):
    shuffled = runners.repartition(13, F.rand(seed=7))
    for analysis in [results.consecutive_winners, stats.horse_career_summary,
                     results.streaks_broken_by_losses, stats.top_earners_per_sire]:
        assert rows_of(analysis(shuffled).collect()) == rows_of(analysis(runners).collect())


def test_counts_round_trip(spark, runners, scratch):
    counts = results.winning_combinations(runners)
    write_counts(counts, f"{scratch}/counts")
    assert rows_of(read_counts(spark, f"{scratch}/counts").collect()) == rows_of(counts.collect())
    with pytest.raises(FileExistsError):
        write_counts(counts, f"{scratch}/counts")
