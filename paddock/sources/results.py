"""Named results tables: one row per runner per race, 37 named text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.text import value

# The 37 fields of a result record, in file order (positions 0 to 36).
RESULT_FIELDS = [
    "race_date", "race_id", "region", "course", "off_time", "race_name", "race_type",
    "race_class", "pattern", "rating_band", "age_band", "sex_rest", "distance", "going",
    "ran", "pos", "draw", "ovr_btn", "btn", "horse", "age", "sex", "weight", "headgear",
    "race_time", "dec_odds", "jockey", "trainer", "prize", "rating", "rpr", "ts", "sire",
    "dam", "damsire", "owner", "comment",
]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table."""
    return spark.read.parquet(path)


def named_results(df: DataFrame, id_col: str | None = "runner_id") -> DataFrame:
    """Every result field trimmed of U+0000-U+0020, NULL read as empty.

    Only the columns a later step uses are read: Catalyst drops the unused
    projections, so the Parquet scan keeps a narrow read schema.
    """
    cols = [F.col(id_col)] if id_col else []
    present = set(df.columns)
    cols += [value(name).alias(name) for name in RESULT_FIELDS if name in present]
    return df.select(*cols)
