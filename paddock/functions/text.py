"""Text handling: trimming, comma splitting and field access.

Result files are plain comma-separated lines with no quoting, so a line is
split at every comma and fields are addressed by position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a trim removes from either end of a value
# (spaces, tabs, carriage returns and the other control characters).
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

# A decimal number: optional sign, digits with an optional point, or a point
# and digits, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Trim U+0000-U+0020 from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(CONTROL_CHARS))


def value(c: Column | str) -> Column:
    """Trimmed value with NULL read as the empty string."""
    return F.coalesce(clean(c), F.lit(""))


def split_fields(line: Column | str) -> Column:
    """Split at every comma, quotes meaning nothing, keeping trailing empties."""
    return F.split(_col(line), ",", -1)


def field_count(line: Column | str) -> Column:
    """Number of comma-separated fields (commas plus one), counted without splitting."""
    line = _col(line)
    return F.length(line) - F.length(F.replace(line, F.lit(","), F.lit(""))) + 1


def kept_width(line: Column | str) -> Column:
    """Field count once trailing fields that are exactly empty are dropped.

    Trailing empty fields are the trailing commas. A field holding a space or a
    carriage return is not empty. An empty line, or one made only of commas,
    has width 0.
    """
    line = _col(line)
    stripped = F.rtrim(line, F.lit(","))
    trailing = F.length(line) - F.length(stripped)
    return F.when(stripped == "", F.lit(0)).otherwise(field_count(line) - trailing)


def leading_fields(line: Column | str, n: int) -> Column:
    """The first ``n`` fields of a line; anything after them stays unsplit.

    Element ``n`` (0-based) holds the rest of the line, so positions 0 to
    ``n - 1`` are exact fields while long trailing text is never cut up.
    """
    return F.split(_col(line), ",", n + 1)


def field(fields: Column | str, index: int) -> Column:
    """Trimmed field at a 0-based position; NULL when the line is shorter."""
    return clean(F.get(_col(fields), F.lit(index)))


def decimal_value(c: Column | str) -> Column:
    """The value as a double when it reads as a decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def seconds_of(c: Column | str) -> Column:
    """Seconds of a time written ``1:23.45`` (minutes, two-digit seconds below 60, maybe decimals), else NULL."""
    c = _col(c)
    minutes = F.split_part(c, F.lit(":"), F.lit(1)).try_cast("double")
    seconds = F.split_part(c, F.lit(":"), F.lit(2)).try_cast("double")
    return F.when(c.rlike(r"^[0-9]+:[0-5][0-9]([.][0-9]+)?\z"), minutes * 60 + seconds)
