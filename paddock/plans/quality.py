"""Data-quality views: repeated lines, quarantined lines, prize parsing,
ambiguous names and repeated results.

These explain where the headline analyses can be thrown off: repeated lines
double-count wins and break streaks, a horse under two sires counts for both,
and names differing only in case are different horses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.text import clean, leading_fields
from paddock.operators.partnerships import count_by, winners
from paddock.plans.results import paid_runs
from paddock.sources.lines import RECORD_WIDTH, ingest_reason
from paddock.sources.results import RESULT_FIELDS


def duplicate_result_lines(lines: DataFrame) -> DataFrame:
    """Line texts occurring on two or more rows, with copies, first id and files."""
    rows = lines.where(F.col("line") != "")
    per_file = rows.groupBy("line", "file_name").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first")
    )
    agg = per_file.groupBy("line").agg(
        F.sum("_n").cast("long").alias("copies"),
        F.min("_first").alias("first_line_id"),
        F.count(F.lit(1)).alias("files"),
    )
    return agg.where(F.col("copies") >= 2)


def line_reasons(lines: DataFrame) -> DataFrame:
    """Every line with its ingest outcome: `blank`, `header`, `short` or `accepted`."""
    split = lines.withColumn("fields", leading_fields("line", RECORD_WIDTH))
    return split.withColumn("reason", F.coalesce(ingest_reason(), F.lit("accepted")))


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Lines per (file, ingest outcome)."""
    return count_by(line_reasons(lines), "file_name", "reason", name="lines")


def prize_parse_outcomes(results: DataFrame) -> DataFrame:
    """Rows and pesos per prize outcome: `EUR`, `GBP` or `unreadable` (0 pesos)."""
    paid = paid_runs(results).withColumn(
        "outcome", F.when(F.col("prize_clp") == 0, F.lit("unreadable")).otherwise(F.col("currency"))
    )
    return paid.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("prize_clp").cast("long").alias("total_clp")
    )


def horses_under_several_sires(results: DataFrame) -> DataFrame:
    """Horse names recorded with two or more sires, the sires sorted."""
    rows = results.where((F.col("horse") != "") & (F.col("sire") != ""))
    per_sire = count_by(rows, "horse", "sire", name="_n")
    agg = per_sire.groupBy("horse").agg(
        F.sort_array(F.collect_list("sire")).alias("sires"),
        F.count(F.lit(1)).alias("n_sires"),
        F.sum("_n").cast("long").alias("rows"),
    )
    return agg.where(F.col("n_sires") >= 2)


def same_day_double_winners(results: DataFrame) -> DataFrame:
    """(horse, date) pairs with two or more wins, and their distinct race ids."""
    wins = winners(results).where(F.col("horse") != "")
    agg = wins.groupBy("horse", "race_date").agg(
        F.count(F.lit(1)).alias("wins"), F.count_distinct("race_id").alias("races")
    )
    return agg.where(F.col("wins") >= 2)


def wins_per_race_date(results: DataFrame) -> DataFrame:
    """Winning rows and distinct non-empty race ids per race date."""
    wins = winners(results).where(F.col("race_date") != "")
    return wins.groupBy("race_date").agg(
        F.count(F.lit(1)).alias("wins"),
        F.count_distinct(F.when(F.col("race_id") != "", F.col("race_id"))).alias("races"),
    )


def horse_name_case_variants(results: DataFrame) -> DataFrame:
    """Lower-cased names with two or more spellings, the spellings sorted."""
    rows = results.where(F.col("horse") != "").withColumn("folded", F.lower("horse"))
    per_spelling = count_by(rows, "folded", "horse", name="_n")
    agg = per_spelling.groupBy("folded").agg(
        F.sort_array(F.collect_list("horse")).alias("variants"),
        F.count(F.lit(1)).alias("_spellings"),
        F.sum("_n").cast("long").alias("rows"),
    )
    return agg.where(F.col("_spellings") >= 2).select("folded", "variants", "rows")


def runners_dedup(runners: DataFrame, id_col: str = "runner_id") -> DataFrame:
    """One row per group of copies: the first-loaded row as stored, and ``copies``.

    Copies agree on all 37 fields once trimmed, NULL and empty being equal. They
    are grouped by a SHA-256 digest of those fields with partial aggregation, so a
    group of millions of copies is reduced in every task before the shuffle; the
    kept rows are then fetched by id.
    """
    fields = F.to_json(F.array(*[F.coalesce(clean(c), F.lit("")) for c in RESULT_FIELDS]))
    groups = runners.groupBy(F.unhex(F.sha2(fields, 256)).alias("_digest")).agg(
        F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("copies")
    )
    return runners.join(groups.drop("_digest"), id_col).select(id_col, "copies", *RESULT_FIELDS)
