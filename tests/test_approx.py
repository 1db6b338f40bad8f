"""Approximate answers stay within their stated bounds of the exact ones."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.operators.partnerships import partnership_keys, winners
from paddock.operators.sketches import heavy_hitters, misra_gries
from paddock.plans import approx, results
from paddock.sources import named_results


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def runners(spark, data_dir, request):
    path = os.path.join(data_dir, request.param, "runners.parquet")
    if not os.path.exists(path):
        pytest.skip("no such table")
    return named_results(spark.read.parquet(path))


def _exact_distinct(runners, group, value):
    rows = runners.where((F.col(group) != "") & (F.col(value) != ""))
    return {r[0]: r[1] for r in rows.groupBy(group).agg(F.count_distinct(value)).collect()}


@pytest.mark.parametrize(
    "analysis,group,value",
    [(approx.approx_offspring_per_sire, "sire", "horse"),
     (approx.approx_distinct_horses_per_jockey, "jockey", "horse")],
)
def test_distinct_estimates_within_ten_percent(runners, analysis, group, value):
    exact = _exact_distinct(runners, group, value)
    got = {r[0]: r[1] for r in analysis(runners).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.1 * n


def test_quantiles_rank_within_one_percent(runners):
    values = sorted(r.earnings_clp for r in results.horse_earnings(runners).collect())
    n = len(values)
    for r in approx.approx_career_earnings_quantiles(runners).collect():
        below = sum(v < r.earnings_clp for v in values)
        at_or_below = sum(v <= r.earnings_clp for v in values)
        target = r.quantile * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_top_partnerships_bounds(runners):
    exact = {r.combo: r.wins for r in results.winning_combinations(runners).collect()}
    total = sum(exact.values())
    got = {r.combo: r.wins_estimate for r in approx.approx_top_partnerships(runners).collect()}
    assert len(got) <= 20
    for combo, wins in exact.items():
        if wins >= 0.01 * total:
            assert combo in got
    for combo, est in got.items():
        assert abs(est - exact[combo]) <= 0.002 * total


def test_small_summaries_keep_the_bound(spark, runners):
    keys = partnership_keys(winners(runners)).repartition(5)
    counts, total = heavy_hitters(keys, "combo", capacity=20)
    rows = total.first().rows
    exact = {r.combo: r.n for r in keys.groupBy("combo").agg(F.count("*").alias("n")).collect()}
    assert rows == sum(exact.values())
    got = {r.combo: r["count"] for r in counts.collect()}
    for combo, n in exact.items():
        assert n - rows / 21 <= got.get(combo, 0) <= n


def test_misra_gries_cut():
    import pandas as pd

    s = pd.Series({"a": 10, "b": 5, "c": 3, "d": 1})
    assert misra_gries(s, 2).to_dict() == {"a": 7, "b": 2}
