"""Longest runs over very long ordered sequences, split into segments.

A key's rows (a horse's wins, or its races) are range-partitioned by key and
order, so one key with a third of all rows is cut into many ordered segments,
each handled by its own task. Every segment is summarised assuming it starts
fresh, and the summaries of a key (at most one per partition) are folded in
order with the carried run:

* ``first_date``, ``last_date``: the boundary values; when a segment's first
  date equals the previous segment's last date the carried run is dropped
  (NULL ``first_date`` never drops it);
* ``head``: the run reached at the end of the segment's first island, which
  the carried run extends;
* ``inner``: the longest run after the first island (0 if none);
* ``closed``: whether anything after the first island restarted the run;
* ``tail``: the run left at the end when ``closed``.

Range bounds come from sampling. Within one job they are fixed in the
shuffle, and lost map output is recomputed against the same bounds; when the
segmented rows feed two branches of a plan they are checkpointed to the shared
folder (``freeze``) so both branches see the same segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.storage import shared_folder

SEGMENT = "_segment"


def range_segments(
    df: DataFrame, key: str, order: Sequence[str], freeze: bool = False
) -> DataFrame:
    """Rows range-partitioned by (key, order), tagged with their ``_segment``."""
    tagged = df.repartitionByRange(key, *order).withColumn(SEGMENT, F.spark_partition_id())
    if not freeze:
        return tagged
    shared_folder(df.sparkSession)
    return tagged.checkpoint(eager=True)


def segment_summary(
    first_date: Column, last_date: Column, head: Column, inner: Column, closed: Column, tail: Column
) -> Column:
    """The struct one segment contributes to the fold (an aggregate per segment)."""
    return F.struct(
        F.col(SEGMENT).alias("segment"),
        first_date.cast("string").alias("first_date"),
        last_date.cast("string").alias("last_date"),
        head.cast("long").alias("head"),
        F.coalesce(inner.cast("long"), F.lit(0).cast("long")).alias("inner"),
        closed.alias("closed"),
        tail.cast("long").alias("tail"),
    )


def longest_from_segments(summaries: Column) -> Column:
    """Fold a key's collected segment summaries (in segment order) into its longest run."""
    start = F.struct(
        F.lit(0).cast("long").alias("carry"),
        F.lit(0).cast("long").alias("best"),
        F.lit(None).cast("string").alias("last"),
    )

    def step(acc: Column, seg: Column) -> Column:
        keeps = F.coalesce(seg["first_date"] != acc["last"], F.lit(True))
        carried = F.when(keeps, acc["carry"]).otherwise(F.lit(0).cast("long"))
        reached = carried + seg["head"]
        return F.struct(
            F.when(seg["closed"], seg["tail"]).otherwise(reached).alias("carry"),
            F.greatest(acc["best"], reached, seg["inner"]).alias("best"),
            seg["last_date"].alias("last"),
        )

    return F.aggregate(F.array_sort(summaries), start, step, lambda acc: acc["best"])


def running_totals(
    df: DataFrame, key: str, order: Sequence[str], value: str, number: str, total: str
) -> DataFrame:
    """Add ``number`` (1-based position in ``order`` within ``key``) and
    ``total`` (running sum of ``value`` up to and including the row).

    Each ordered segment numbers and sums its own rows; a table of segment
    sizes and sums (at most one row per key and partition) then gives every
    segment the count and sum of the segments before it.
    """
    segments = range_segments(df, key, order, freeze=True)
    inside = Window.partitionBy(key, SEGMENT).orderBy(*order)
    local = segments.withColumns(
        {
            "_n": F.row_number().over(inside),
            "_t": F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    )
    before = Window.partitionBy(key).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        segments.groupBy(key, SEGMENT)
        .agg(F.count(F.lit(1)).alias("_cnt"), F.sum(value).alias("_sum"))
        .select(
            key,
            SEGMENT,
            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_n0"),
            F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_t0"),
        )
    )
    return (
        local.join(offsets, [key, SEGMENT])
        .withColumns(
            {
                number: (F.col("_n0") + F.col("_n")).cast("long"),
                total: (F.col("_t0") + F.col("_t")).cast("long"),
            }
        )
        .drop(SEGMENT, "_n", "_t", "_n0", "_t0")
    )


def number_within(df: DataFrame, key: str, order: Sequence[str | Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within ``key``.

    Rows are numbered by ordered segments, so no task holds a whole group.
    ``order`` lists column names or value expressions, all sorted ascending
    (negate a number to sort it descending), and must be a total order within a
    key.
    """
    names = [o if isinstance(o, str) else f"_o{i}" for i, o in enumerate(order)]
    added = {n: o for n, o in zip(names, order) if not isinstance(o, str)}
    staged = df.withColumns(added | {"_one": F.lit(1)})
    return running_totals(staged, key, names, "_one", name, "_ones").drop("_one", "_ones", *added)
