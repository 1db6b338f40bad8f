"""Winning runs: consecutive wins on distinct successive race dates.

A horse's wins are put in the byte order of the text
``race_date|race_id|age|weight|jockey|trainer|rating``. A run grows by one when
a win's date differs from the previous win's and restarts at 1 when it is the
same, so two wins on one day break a run; losses are not looked at.

Identical wins are first collapsed into one row with a ``copies`` count, with
partial aggregation before the shuffle, so a block of repeated rows costs one
row. The distinct wins are then cut into ordered segments (see
``paddock.operators.runs``); run lengths within a segment come from windows
(gaps and islands) and the segments of a horse are folded in order, so no
task ever holds all of one horse's wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.runs import SEGMENT, longest_from_segments, range_segments, segment_summary

# The fields, in order, whose pipe-joined text orders a horse's wins.
WIN_ORDER_FIELDS = ["race_date", "race_id", "age", "weight", "jockey", "trainer", "rating"]


def win_order(cols: Sequence[str] = WIN_ORDER_FIELDS) -> Column:
    """The pipe-joined sort text of a win (a missing field joins as empty)."""
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def distinct_wins(
    wins: DataFrame, key: str, order: str, date: str, *aggs: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """One row per distinct (key, order, date) with ``copies`` and ``aggs``.

    ``carry`` names text columns that are equal on identical wins; they join
    the grouping key, which keeps the aggregate hash-based (no text buffers).
    """
    return wins.groupBy(key, order, date, *carry).agg(F.count(F.lit(1)).alias("copies"), *aggs)


def with_run_lengths(
    distinct: DataFrame, key: str | Sequence[str], order: str, date: str
) -> DataFrame:
    """Add ``run``: the run length reached at the first copy of each row, and
    ``_island``: 1 for rows of the first island, more after each restart.

    Later copies of a row share its date and so stand at 1; the maximum of
    ``run`` over a key is therefore its longest run.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(order, date)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rn = F.row_number().over(w)
    prev_date = F.lag(date).over(w)
    prev_copies = F.lag("copies").over(w)
    step = distinct.withColumns(
        {
            "_rn": rn,
            "_break": F.coalesce(F.col(date).eqNullSafe(prev_date) & prev_date.isNotNull(), F.lit(False)),
            "_after_copies": F.coalesce(prev_copies >= 2, F.lit(False)),
        }
    )
    start = (F.col("_rn") == 1) | F.col("_break") | F.col("_after_copies")
    offset = F.when(F.col("_after_copies") & ~F.col("_break"), F.lit(1)).otherwise(F.lit(0))
    step = step.withColumns(
        {
            "_start_rn": F.max(F.when(start, F.col("_rn"))).over(running),
            "_start_offset": F.last(F.when(start, offset), ignorenulls=True).over(running),
            "_island": F.sum(start.cast("int")).over(running),
        }
    )
    return step.withColumn(
        "run", (F.col("_start_offset") + F.col("_rn") - F.col("_start_rn") + 1).cast("long")
    ).drop("_break", "_after_copies", "_start_rn", "_start_offset")


def segmented_runs(
    distinct: DataFrame,
    key: str,
    order: str,
    date: str,
    segment_aggs: Sequence[Column] = (),
    key_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Per key: ``max_consecutive`` plus ``key_aggs``, from segmented distinct wins.

    ``segment_aggs`` are computed per segment over the distinct wins (with
    ``run`` and ``_rn`` available); ``key_aggs`` then combine the per-segment
    rows of a key.
    """
    segments = range_segments(distinct, key, [order, date])
    runs = with_run_lengths(segments, [key, SEGMENT], order, date)
    last_copies = F.max_by("copies", "_rn")
    closed = (F.max("_island") > 1) | (last_copies >= 2)
    tail = F.when(last_copies >= 2, F.lit(1)).otherwise(F.max_by("run", "_rn"))
    per_segment = runs.groupBy(key, SEGMENT).agg(
        segment_summary(
            F.min_by(date, "_rn"),
            F.max_by(date, "_rn"),
            F.max(F.when(F.col("_island") == 1, F.col("run"))),
            F.max(F.when(F.col("_island") > 1, F.col("run"))),
            closed,
            tail,
        ).alias("_summary"),
        *segment_aggs,
    )
    return per_segment.groupBy(key).agg(
        longest_from_segments(F.collect_list("_summary")).alias("max_consecutive"),
        *key_aggs,
    )


def longest_runs(
    wins: DataFrame, key: str = "horse", order: str = "win_order", date: str = "race_date"
) -> DataFrame:
    """Per key: ``total_wins`` and ``max_consecutive``."""
    distinct = distinct_wins(wins, key, order, date)
    return segmented_runs(
        distinct,
        key,
        order,
        date,
        segment_aggs=[F.sum("copies").alias("_copies")],
        key_aggs=[F.sum("_copies").cast("long").alias("total_wins")],
    ).select(key, "total_wins", "max_consecutive")
