"""Carrying decisions about documents back to their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """A 64-bit key of a document's row, from its doc_id and text."""
    return F.xxhash64("doc_id", "text")


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as no column of the table has."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def packed(documents: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns, and all columns as they are in one named ``_whole``.

    Operators replace columns that have the names of their results; inside
    ``_whole`` the documents' own values are safe. Texts are not held twice.
    """
    own = [documents[f"`{c}`"] for c in documents.columns if c != "text"]
    return documents.select(*needed, F.struct(*own).alias("_whole"))


def unpacked(documents: DataFrame) -> list[Column]:
    """The columns of ``documents``, to select from what an operator made of them packed."""
    return [
        F.col("text") if c == "text" else F.col("_whole").getField(c).alias(c) for c in documents.columns
    ]


def keep_rows(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``documents`` whose key is in column ``row`` of ``kept``, all columns.

    Rows that agree in doc_id and text are one document and come out once.
    """
    key = free_name(documents, "_row")
    wanted = kept.select(F.col("row").alias(key)).distinct()
    keyed = documents.withColumn(key, row_key())
    return keyed.join(wanted, key, "left_semi").dropDuplicates([key]).drop(key)
