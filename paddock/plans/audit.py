"""Races checked as a whole: those whose runners contradict each other are set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.results import RESULT_FIELDS

#: Fields that all runners of a race share.
RACE_FIELDS = RESULT_FIELDS[: RESULT_FIELDS.index("ran") + 1]


def whole_number(text: str) -> Column:
    """ASCII digits without leading zeros, of any length; NULL for anything else."""
    digits = F.when(F.col(text).rlike(r"^[0-9]+\z"), F.ltrim(F.col(text), F.lit("0")))
    return F.when(digits == "", F.lit("0")).otherwise(digits)


def race_problems(rows: DataFrame) -> DataFrame:
    """What is wrong with each race: race_id, problem and the race's number of rows.

    * ``race_fields``: its rows differ in a field of the race, from race_date to ran;
    * ``field_size``: ran is not the number of its horses;
    * ``horse_twice``, ``jockey_twice``: a name is on several rows;
    * ``positions``: nobody won, or a finishing position is not one more than the number
      of runners ahead (dead heats share a position, and the next ones are skipped).

    Rows without a race_id are in no race. Names and positions are counted before they
    are compared, so a race_id that very many rows share costs little.
    """
    races = rows.where("race_id != ''")
    shared = F.struct(*RACE_FIELDS)
    whole = races.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("runners"), (F.min(shared) != F.max(shared)).alias("race_fields"),
        F.min(F.coalesce(whole_number("ran"), F.lit(""))).alias("_least_ran"), F.max(whole_number("ran")).alias("_most_ran"),
        (~F.bool_or(F.col("pos") == "1")).alias("_no_winner"),
    )
    kinds = {"horse": F.col("horse"), "jockey": F.col("jockey"), "pos": F.coalesce(whole_number("pos"), F.lit(""))}
    values = F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in kinds.items()]))
    counted = races.select("race_id", values).where("value != ''").groupBy("race_id", "kind", "value").count()
    # Only positions have an order; every name stands alone.
    apart = F.when(F.col("kind") != "pos", F.col("value"))
    ahead = F.sum("count").over(
        Window.partitionBy("race_id", "kind", apart).orderBy(F.length("value"), "value")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_kind = lambda kind: F.col("kind") == kind
    wrong = F.col("value") != (F.coalesce("_ahead", F.lit(0)) + 1).cast("string")
    names = counted.withColumn("_ahead", ahead).groupBy("race_id").agg(
        F.count_if(is_kind("horse")).alias("_horses"),
        F.bool_or(is_kind("horse") & (F.col("count") > 1)).alias("horse_twice"),
        F.bool_or(is_kind("jockey") & (F.col("count") > 1)).alias("jockey_twice"),
        F.bool_or(is_kind("pos") & wrong).alias("_misplaced"),
    )
    horses = F.coalesce("_horses", F.lit(0)).cast("string")
    found = {
        "race_fields": F.col("race_fields"),
        "field_size": (F.col("_least_ran") != horses) | (F.col("_most_ran") != horses),
        "horse_twice": F.col("horse_twice"), "jockey_twice": F.col("jockey_twice"),
        "positions": F.col("_no_winner") | F.coalesce("_misplaced", F.lit(False)),
    }
    problems = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in found.items()]))
    return whole.join(names, "race_id", "left").select("race_id", F.explode(problems).alias("problem"), "runners")


def audit_races(results: DataFrame, folder: str) -> DataFrame:
    """Checks every race, writes the results by outcome and returns the problems found.

    Results that were loaded twice count once, under their smallest runner_id. Table
    ``folder``/runners holds them in two partitions: outcome ``accepted``, and
    ``quarantined`` for races with problems, named in ``problems``, and for rows without a
    race_id (problem ``no_race``). Table ``folder``/problems holds what is returned.
    """
    spark = results.sparkSession
    results.groupBy(*RESULT_FIELDS).agg(F.min("runner_id").alias("runner_id")).write.parquet(f"{folder}/loaded")
    rows = spark.read.parquet(f"{folder}/loaded")
    race_problems(rows).write.parquet(f"{folder}/problems")
    problems = spark.read.parquet(f"{folder}/problems")
    listed = problems.groupBy("race_id").agg(F.sort_array(F.collect_set("problem")).alias("problems"))
    none = F.when(F.col("race_id") == "", F.array(F.lit("no_race"))).otherwise(F.array().cast("array<string>"))
    checked = rows.join(listed, "race_id", "left").withColumn("problems", F.coalesce("problems", none))
    outcome = F.when(F.size("problems") == 0, "accepted").otherwise("quarantined")
    checked.select("runner_id", *RESULT_FIELDS, "problems", outcome.alias("outcome")).write.partitionBy(
        "outcome"
    ).parquet(f"{folder}/runners")
    return problems
