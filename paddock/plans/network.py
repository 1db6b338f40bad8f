"""The partnership network: horses, jockeys and trainers joined by wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.graph import connected_components
from paddock.operators.partnerships import winners


def partnership_edges(results: DataFrame) -> DataFrame:
    """One edge per winning partnership: ``H:<horse>`` or ``T:<trainer>`` to ``J:<jockey>``."""
    wins = winners(results)
    partners = F.array_compact(
        F.array(
            F.when(F.col("horse") != "", F.concat(F.lit("H:"), F.col("horse"))),
            F.when(F.col("trainer") != "", F.concat(F.lit("T:"), F.col("trainer"))),
        )
    )
    return (
        wins.where(F.col("jockey") != "")
        .select(F.explode(partners).alias("src"), F.concat(F.lit("J:"), F.col("jockey")).alias("dst"))
        .distinct()
    )


def partnership_components(results: DataFrame) -> DataFrame:
    """Every vertex with a winning partnership, its cluster's smallest vertex and size."""
    return connected_components(partnership_edges(results))
