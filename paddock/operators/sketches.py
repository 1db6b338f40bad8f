"""Small summaries of large tables: heavy hitters.

Heavy hitters use the Misra-Gries summary, which is mergeable: every task
summarises its rows batch by batch in at most ``capacity`` counters, and the
per-task summaries are summed by key. Each summed count underestimates the
true count by at most ``rows / (capacity + 1)``, so every key holding more
than that share of the rows is found.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The summary function runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def misra_gries(counts: pd.Series, capacity: int) -> pd.Series:
    """Cut a summary to ``capacity`` counters: subtract the next-largest count."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summarise(key: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            summary = summary.add(batch[key].value_counts(), fill_value=0).astype("int64")
            summary = misra_gries(summary, capacity)
        out = pd.DataFrame({key: summary.index.astype(str), "count": summary.values.astype("int64")})
        yield pd.concat(
            [out, pd.DataFrame({key: [None], "count": [rows]})], ignore_index=True
        )

    return run


def heavy_hitters(df: DataFrame, key: str, capacity: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Per-key lower-bound counts from merged summaries, and the row total.

    Returns ``(counts, total)``: ``counts`` has ``key`` and ``count`` (at most
    ``capacity`` rows per task, summed), ``total`` one row with ``rows``.
    """
    schema = f"{key} string, count long"
    partial = df.select(key).mapInPandas(_summarise(key, capacity), schema)
    counts = partial.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("count").alias("count")
    )
    total = partial.where(F.col(key).isNull()).agg(F.sum("count").alias("rows"))
    return counts, total
