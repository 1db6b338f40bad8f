"""Sorting, top-k and ranking steps.

Top-k steps plan as ``TakeOrderedAndProject``: every task keeps its own k best
rows and only those reach the final task. A global rank over an unbounded
result never moves all rows into one partition: it sorts in parallel, freezes
the sorted partitions, and offsets each partition by the sizes before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.storage import shared_folder

# Bits of monotonically_increasing_id() that hold the row number in a partition.
_ROW_BITS = 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows in ``order``, numbered 1..k in ``rank``."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k_distinct(
    df: DataFrame, key: str, metric: str, k: int, rank: str = "rank"
) -> DataFrame:
    """The k largest distinct ``metric`` values, each with its greatest ``key``."""
    per_value = df.groupBy(metric).agg(F.max(key).alias(key))
    return top_k(per_value, [F.col(metric).desc()], k, rank)


def rank_with_ties(df: DataFrame, metric: str, k: int, rank: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows with a strictly larger metric) is at most k.

    Only the k largest distinct metric values can qualify, so ranks are taken
    from a histogram of at most k rows and joined back; a large tie at the
    last place never passes through one task.
    """
    hist = df.groupBy(metric).agg(F.count(F.lit(1)).alias("_n"))
    best = hist.orderBy(F.col(metric).desc()).limit(k)
    before = F.sum("_n").over(
        Window.orderBy(F.col(metric).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        best.withColumn(rank, (F.coalesce(before, F.lit(0)) + 1).cast("long"))
        .where(F.col(rank) <= k)
        .select(metric, rank)
    )
    return df.join(F.broadcast(ranks), metric)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first k rows of every group, numbered 1..k.

    The ``row_number() <= k`` filter lets Spark cut each group to k rows in
    every task before the exchange, so a huge group ships only k rows a task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("long")).where(F.col(rank) <= k)


def ties_at_top_per_group(df: DataFrame, group: Sequence[str], metric: str) -> DataFrame:
    """The rows of every group whose ``metric`` equals the group's maximum.

    ``rank() <= 1`` keeps ties, and Spark applies it in every task before the
    exchange, so a large group ships only its local leaders.
    """
    w = Window.partitionBy(*group).orderBy(F.col(metric).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= 1).drop("_rank")


def global_rank(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Number every row 1..n in a total ``order``, without a single partition.

    The sorted rows are checkpointed to the session's checkpoint folder, which
    fixes the partition boundaries and survives executor loss; a table of
    partition sizes (one row per partition) then gives each partition its
    starting offset.
    """
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    shared_folder(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(rank, (F.col("_offset") + in_part + 1).cast("long"))
        .drop("_part", "_row", "_offset")
    )
