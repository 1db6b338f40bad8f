"""Dates written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_date(text: Column | str) -> Column:
    """A `YYYY-MM-DD` text as a date; NULL when it is not a valid date so written."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
