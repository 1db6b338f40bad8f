"""Wins and partnership keys.

A win is a row whose position is exactly ``1``; ``01``, ``1st`` or ``1=`` are
not. A win gives up to two partnership keys, one per pair of non-empty names:
``HORSE_JOCKEY:<horse> - <jockey>`` and ``TRAINER_JOCKEY:<trainer> - <jockey>``.
Keys are plain strings, so different name pairs that join to the same text
share a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORSE_JOCKEY = "HORSE_JOCKEY:"
TRAINER_JOCKEY = "TRAINER_JOCKEY:"


def is_win(pos: Column | str = "pos") -> Column:
    """Position exactly ``1``."""
    pos = F.col(pos) if isinstance(pos, str) else pos
    return pos == "1"


def winners(df: DataFrame, pos: str = "pos") -> DataFrame:
    """Keep the winning rows."""
    return df.where(is_win(pos))


def partnership_combos(
    horse: Column | str = "horse", jockey: Column | str = "jockey", trainer: Column | str = "trainer"
) -> Column:
    """Array of the zero, one or two partnership keys of a row (empty = missing)."""
    h, j, t = (F.col(c) if isinstance(c, str) else c for c in (horse, jockey, trainer))
    both_hj = (h != "") & (j != "")
    both_tj = (t != "") & (j != "")
    return F.array_compact(
        F.array(
            F.when(both_hj, F.concat(F.lit(HORSE_JOCKEY), h, F.lit(" - "), j)),
            F.when(both_tj, F.concat(F.lit(TRAINER_JOCKEY), t, F.lit(" - "), j)),
        )
    )


def partnership_keys(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per partnership key of every row (one scan, no union)."""
    keep = keep or []
    return df.select(*keep, F.explode(partnership_combos()).alias("combo"))


def count_by(df: DataFrame, *keys: str, name: str = "wins") -> DataFrame:
    """Rows per key, repeats included (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
