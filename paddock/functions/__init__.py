"""Column expressions shared by the analyses."""

from paddock.functions.text import (
    CONTROL_CHARS,
    clean,
    decimal_value,
    field,
    field_count,
    kept_width,
    leading_fields,
    split_fields,
    value,
)
from paddock.functions.money import (
    EUR_TO_CLP,
    GBP_TO_CLP,
    prize_clp,
    prize_currency,
)

__all__ = [
    "CONTROL_CHARS",
    "clean",
    "decimal_value",
    "field",
    "field_count",
    "kept_width",
    "leading_fields",
    "split_fields",
    "value",
    "EUR_TO_CLP",
    "GBP_TO_CLP",
    "prize_clp",
    "prize_currency",
]
