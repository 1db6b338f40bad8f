"""Partnership tallies as ``key<TAB>count`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.storage import refuse_existing

# A count is an optional sign and ASCII digits only, to the very end of the text.
COUNT_PATTERN = r"^[+-]?[0-9]+\z"


def parse_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split each line at its first tab into ``combo`` and ``wins``.

    Lines without a tab, or whose count is padded, decimal, holds another tab
    or overflows a signed 32-bit integer, are dropped. Other columns are kept.
    """
    parts = F.split(F.col(line), "\t", 2)
    count_text = F.get(parts, F.lit(1))
    return (
        lines.withColumns(
            {
                "combo": F.get(parts, F.lit(0)),
                "wins": F.when(count_text.rlike(COUNT_PATTERN), count_text.try_cast("int")).cast(
                    "long"
                ),
            }
        )
        .where(F.col("wins").isNotNull())
        .drop(line)
    )


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file under ``path`` as tallies: ``combo``, ``wins``."""
    return parse_counts(spark.read.text(path), "value")


def write_counts(counts: DataFrame, path: str, order: str | None = None) -> None:
    """Write ``combo<TAB>wins`` lines to a new folder; refuse an existing one.

    With ``order``, all rows go to one file, sorted by that column in the task
    that writes it.
    """
    refuse_existing(counts.sparkSession, path)
    if order:
        counts = counts.repartition(1).sortWithinPartitions(order)
    out = counts.select(F.concat_ws("\t", F.col("combo"), F.col("wins").cast("string")).alias("value"))
    out.write.mode("errorifexists").text(path)
