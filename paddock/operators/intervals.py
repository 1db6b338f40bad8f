"""Rows in time: what happened last before each row, and which rows overlap.

Both avoid comparing all rows of a key. The last value before a row comes from one row per
key and day, of which there are only as many as the calendar has days. Overlapping spans
meet under blocks of time: each span is listed under every block that it touches, and looked
up once, in the block in which the later of two begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_day_before(rows: DataFrame, key: str, day: str, kept: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: what their key has on its last earlier day, or NULL.

    ``kept`` is an aggregate over the rows of one key and day.
    """
    daily = rows.groupBy(key, day).agg(kept.alias("_kept"))
    earlier = F.lag(F.struct(F.col(day), "_kept")).over(Window.partitionBy(key).orderBy(day))
    return rows.join(daily.select(key, day, earlier.alias(name)), [key, day])


def overlapping(spans: DataFrame, keys: list[str], start: str, length: str, block: float, last: float) -> DataFrame:
    """Pairs of spans with equal ``keys`` that share a moment, ends included: a and b.

    ``a`` begins first, or with ``b``; each span also meets itself. No span begins before 0
    or after ``last``, and ``block`` is the length of a block of time. a and b are structs
    of the columns that are no keys.
    """
    own = F.struct(*[c for c in spans.columns if c not in keys])
    number = lambda moment: F.floor(F.least(moment, F.lit(last)) / block)
    blocks = F.sequence(number(F.col(start)), number(F.col(start) + F.col(length)))
    first = spans.select(*keys, own.alias("a"), F.explode(blocks).alias("_block"))
    second = spans.select(*keys, own.alias("b"), number(F.col(start)).alias("_block"))
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    meet = (a(start) <= b(start)) & (b(start) - a(start) <= a(length))
    return first.join(second, [*keys, "_block"]).where(meet).drop("_block")
