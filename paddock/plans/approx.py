"""Approximate answers at any scale: distinct counts, quantiles, leaderboards.

Distinct counts use HyperLogLog sketches of 8192 buckets, a standard error of about
1.2%, and small counts are near exact. The quantiles use Spark's mergeable quantile
sketch at a rank error of 1/10000.
The partnership leaderboard reads a Misra-Gries summary instead of counting
every partnership exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.partnerships import partnership_keys, winners
from paddock.operators.sketches import heavy_hitters
from paddock.plans.results import horse_earnings

# Buckets of a distinct-count sketch, as a power of two: a standard error of 1.2%.
SKETCH_BITS = 13
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10000


def _approx_distinct(results: DataFrame, group: str, value: str, name: str) -> DataFrame:
    rows = results.where((F.col(group) != "") & (F.col(value) != ""))
    return rows.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS)).cast("double").alias(name)
    )


def approx_offspring_per_sire(results: DataFrame) -> DataFrame:
    """Estimated distinct offspring of every sire."""
    return _approx_distinct(results, "sire", "horse", "offspring_estimate")


def approx_distinct_horses_per_jockey(results: DataFrame) -> DataFrame:
    """Estimated distinct horses each jockey rode."""
    return _approx_distinct(results, "jockey", "horse", "horses_estimate")


def approx_career_earnings_quantiles(results: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of career pesos over horses with a prize."""
    careers = horse_earnings(results)
    sketch = careers.agg(
        F.percentile_approx("earnings_clp", QUANTILES, QUANTILE_ACCURACY).alias("values")
    )
    return sketch.select(
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"), F.col("values")
            )
        ).alias("q")
    ).select(
        F.col("q.quantile").cast("double").alias("quantile"),
        F.col("q.values").cast("double").alias("earnings_clp"),
    )


def approx_top_partnerships(results: DataFrame, k: int = 20, capacity: int = 1000) -> DataFrame:
    """The k partnerships with the most wins, read from a heavy-hitter summary.

    Estimates are lower bounds off by at most W / (capacity + 1), W being all
    wins counted; every partnership above that share is in the summary.
    """
    keys = partnership_keys(winners(results))
    counts, _ = heavy_hitters(keys, "combo", capacity)
    best = counts.orderBy(F.col("count").desc(), F.col("combo").asc()).limit(k)
    return best.select("combo", F.col("count").alias("wins_estimate"))
