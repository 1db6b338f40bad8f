"""Raw result lines: splitting, admission rules and named fields.

A raw line holds the 37-field record as comma-separated text with no
quoting. Each analysis admits a line by its own rule: a minimum field count
and a header test on one field. Lines whose quoted text holds commas shift
their later fields; that is kept, not repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.text import clean, field, field_count, kept_width, split_fields
from paddock.sources.results import RESULT_FIELDS

# The eleven fields the analyses read, by position in the record.
ANALYSIS_FIELDS = {
    "race_date": 0, "race_id": 1, "pos": 15, "horse": 19, "age": 20, "weight": 22,
    "jockey": 26, "trainer": 27, "prize": 28, "rating": 29, "sire": 32,
}

# Admission rules per analysis family: minimum width, whether trailing empty
# fields count towards it, and the header test (position, header word).
ADMISSION = {
    "for_partnerships": (37, False, 14, "pos"),
    "for_starts": (20, True, 19, "horse"),
    "for_prizes": (29, True, 28, "prize"),
    "for_sires": (33, True, 32, "sire"),
    "for_ages": (21, True, 19, "age"),
}


# Fields the analyses and the ingest read lie at positions 0 to 36.
RECORD_WIDTH = len(RESULT_FIELDS)


def read_result_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every text line under ``path`` (recursively) as ``file_name``, ``line``.

    Lines keep everything but their newline; a trailing carriage return stays
    part of the line, as it does in the result tables.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def split_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``fields`` (every comma splits), ``n_fields`` and ``n_fields_kept``."""
    return df.withColumns(
        {
            "fields": split_fields(line),
            "n_fields": F.size(split_fields(line)),
            "n_fields_kept": kept_width(line),
        }
    )


def admitted(rule: str, fields: Column | str = "fields", line: Column | str = "line") -> Column:
    """Whether a line passes one analysis' width and header test."""
    min_width, with_trailing, pos, header = ADMISSION[rule]
    fields = F.col(fields) if isinstance(fields, str) else fields
    width = field_count(line) if with_trailing else kept_width(line)
    return (width >= min_width) & (field(fields, pos) != header)


def admission_flags(split: DataFrame) -> DataFrame:
    """One boolean per analysis family, for lines already split."""
    return split.withColumns({rule: admitted(rule) for rule in ADMISSION})


def named_fields(split: DataFrame) -> DataFrame:
    """The eleven analysis fields by position, trimmed; NULL when absent."""
    return split.withColumns(
        {name: field("fields", pos) for name, pos in ANALYSIS_FIELDS.items()}
    )


def ingest_reason(line: Column | str = "line", fields: Column | str = "fields") -> Column:
    """Why a line is set aside (`blank`, `header`, `short`), NULL if accepted."""
    line = F.col(line) if isinstance(line, str) else line
    fields = F.col(fields) if isinstance(fields, str) else fields
    header = (
        (field(fields, 14) == "pos")
        | field(fields, 19).isin("horse", "age")
        | (field(fields, 28) == "prize")
        | (field(fields, 32) == "sire")
    )
    return (
        F.when(clean(line) == "", F.lit("blank"))
        .when(F.coalesce(header, F.lit(False)), F.lit("header"))
        .when(field_count(line) < len(RESULT_FIELDS), F.lit("short"))
    )


def result_record(fields: Column | str = "fields") -> list[Column]:
    """Fields 0-36 trimmed and named (apply ``empty_as_null`` in a later select)."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return [field(fields, pos).alias(name) for pos, name in enumerate(RESULT_FIELDS)]


def empty_as_null(df: DataFrame, names: list[str] = RESULT_FIELDS) -> DataFrame:
    """Empty strings as NULL. Kept as its own projection so that each trimmed
    value, referenced twice here, is computed once."""
    return df.withColumns({n: F.when(F.col(n) != "", F.col(n)) for n in names})
