"""Prize money: mixed pound and euro texts converted to Chilean pesos (CLP).

A prize text keeps only ASCII digits, points and the two currency signs. Any
euro sign makes it euros; everything else, bare numbers included, is pounds.
The leading number (digits, an optional point, digits) is multiplied by the
exchange rate and truncated to whole pesos, row by row, before any sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange rates to Chilean pesos, per euro and per pound.
EUR_TO_CLP = 1091.0
GBP_TO_CLP = 1278.0


def _kept(prize: Column) -> Column:
    return F.regexp_replace(prize, "[^0-9.£€]", "")


def prize_currency(prize: Column | str) -> Column:
    """`EUR` when a euro sign survives the clean-up, else `GBP`."""
    prize = F.col(prize) if isinstance(prize, str) else prize
    return F.when(_kept(prize).contains("€"), F.lit("EUR")).otherwise(F.lit("GBP"))


def prize_clp(prize: Column | str) -> Column:
    """Whole pesos for one prize text; 0 when no leading number can be read.

    NULL in gives NULL out, so callers decide which rows carry a prize.
    """
    prize = F.col(prize) if isinstance(prize, str) else prize
    kept = _kept(prize)
    rate = F.when(kept.contains("€"), F.lit(EUR_TO_CLP)).otherwise(F.lit(GBP_TO_CLP))
    number = F.regexp_extract(F.regexp_replace(kept, "[£€]", ""), r"^[0-9]*[.]?[0-9]*", 0)
    amount = F.when(number.isin("", "."), F.lit(0.0)).otherwise(number.try_cast("double"))
    pesos = F.coalesce((amount * rate).try_cast("long"), F.lit(0).cast("long"))
    return F.when(prize.isNotNull(), pesos)
