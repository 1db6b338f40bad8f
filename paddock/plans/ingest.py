"""Raw result lines: splitting, admission, named fields and ingest.

Raw lines are comma-separated text with no quoting. These steps turn them
into tables: every field as an array, per-analysis admission flags, the
eleven analysis fields, or the full named record with a quarantine of the
lines that are blank, repeated headers or cut short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.dates import valid_date
from paddock.functions.money import prize_clp
from paddock.functions.text import clean, leading_fields
from paddock.sources.lines import (
    RECORD_WIDTH,
    ADMISSION,
    ANALYSIS_FIELDS,
    admission_flags,
    empty_as_null,
    ingest_reason,
    named_fields,
    result_record,
    split_lines,
)
from paddock.sources.results import RESULT_FIELDS
from paddock.sources.storage import stored


def split_result_lines(lines: DataFrame) -> DataFrame:
    """Every line's fields, their count, and the count without trailing empties."""
    return split_lines(lines).select("line_id", "fields", "n_fields", "n_fields_kept")


def row_admission(lines: DataFrame) -> DataFrame:
    """Which analysis families would admit each line, by width and header rule."""
    flags = admission_flags(split_lines(lines))
    return flags.select("line_id", *ADMISSION)


def named_result_fields(lines: DataFrame) -> DataFrame:
    """The eleven analysis fields of every line, trimmed; NULL when absent."""
    named = named_fields(split_lines(lines))
    return named.select("line_id", *ANALYSIS_FIELDS)


def classify_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Lines with ``reason`` (NULL when accepted) and the named record."""
    split = lines.withColumn("fields", leading_fields("line", RECORD_WIDTH))
    return empty_as_null(split.select(*keep, ingest_reason().alias("reason"), *result_record()))


def ingest_result_lines(lines: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Write accepted lines to a named table and rejected ones to a quarantine.

    Both tables are rewritten whole from the input, so running the ingest again
    on the same lines leaves them unchanged. Each is written from its own reading
    of the lines: nothing is kept on the executors, and the quarantine needs only
    the reason, not the record.
    """
    classified = classify_lines(lines, ["line_id", "file_name"])
    accepted = classified.where(F.col("reason").isNull()).select("line_id", *RESULT_FIELDS)
    rejected = classified.where(F.col("reason").isNotNull()).select("line_id", "file_name", "reason")
    accepted.write.mode("overwrite").parquet(accepted_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.parquet(accepted_path)


# One field with the comma before it: quoted up to a quote that ends a field, or plain.
QUOTED_FIELD = r'(?s),(?:"(?:.*?)"(?=,|\z)|[^",][^,]*|(?=,|\z))'


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Lines split with quotes heeded: ``fields`` and ``reason`` (NULL when kept).

    Reasons are `unclosed` (a quoted field never ends), `width` (other than 37
    fields) and `header`.
    """
    trimmed = lines.select("line_id", F.coalesce(clean("line"), F.lit("")).alias("line"))
    marked = F.concat(F.lit(","), F.col("line"))
    # From a quote that never ends, all that is left of the line is one last match.
    raw = F.regexp_extract_all(marked, F.lit(QUOTED_FIELD + "|.+"), F.lit(0))
    bare = lambda f: F.when(f.startswith(',"'), F.substring(f, F.lit(3), F.length(f) - 3)).otherwise(F.substring(f, 2, 2**31 - 1))
    matched = trimmed.select("line_id", "line", raw.alias("_raw"))
    last = F.element_at("_raw", -1)
    split = matched.select(
        "line_id", "line", F.transform("_raw", lambda f: clean(bare(f))).alias("fields"),
        (last.startswith(',"') & (~last.endswith('"') | (F.length(last) == 2))).alias("_open"),
    )
    reason = (
        F.when(F.col("_open"), "unclosed").when(F.size("fields") != RECORD_WIDTH, "width")
        .when(F.get("fields", F.lit(15)) == "pos", "header")
    )
    return split.withColumn("reason", reason).drop("_open")


def typed_record() -> dict[str, Column]:
    """The eleven analysis fields of ``fields`` with their types; NULL when unreadable."""
    text = {name: F.nullif(F.get("fields", F.lit(i)), F.lit("")) for name, i in ANALYSIS_FIELDS.items()}

    def whole(value: Column) -> Column:
        return F.when(value.rlike(r"^[0-9]+\z"), value.try_cast("int"))

    stones = F.regexp_extract(text["weight"], r"^([0-9]+)-([0-9]+)\z", 1).try_cast("int").cast("long")
    pounds = F.regexp_extract(text["weight"], r"^([0-9]+)-([0-9]+)\z", 2).try_cast("int")
    return {
        "race_date": valid_date(text["race_date"]), "race_id": text["race_id"], "pos": text["pos"],
        "horse": text["horse"], "age": whole(text["age"]),
        "weight_lb": F.coalesce(whole(text["weight"]), (stones * 14 + pounds).try_cast("int")),
        "jockey": text["jockey"], "trainer": text["trainer"], "prize_clp": prize_clp(text["prize"]),
        "rating": whole(text["rating"]), "sire": text["sire"],
    }


def repair_result_lines(lines: DataFrame, results_path: str, quarantine_path: str) -> DataFrame:
    """Write a typed results table from raw lines, and the rejected lines apart.

    Commas inside quotes are kept, and of lines with the same text only the first
    stays. Copies are found by a digest of the line and reduced in every task. Lines are
    parsed once and stored for both outputs.
    """
    record = F.struct("line_id", *[c.alias(n) for n, c in typed_record().items()])
    repaired = stored(repaired_lines(lines).select(
        "line_id", "reason", *[F.when(F.col("reason").isNull(), c).alias(n) for n, c in {
            "_digest": F.unhex(F.sha2("line", 256)), "_record": record,
        }.items()]
    ))
    kept = repaired.where("reason IS NULL")
    first = kept.groupBy("_digest").agg(F.min_by("_record", "_record.line_id").alias("_record"))
    first.select("_record.*").write.mode("overwrite").parquet(results_path)
    repaired.where("reason IS NOT NULL").select("line_id", "reason").write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.parquet(results_path)
