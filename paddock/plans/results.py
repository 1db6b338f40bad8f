"""The project's core analyses over a named results table.

Every function takes a table whose text fields are already trimmed, with a
missing value as the empty string (see ``paddock.sources.named_results``),
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.money import prize_clp, prize_currency
from paddock.functions.text import decimal_value
from paddock.operators.partnerships import count_by, is_win, partnership_keys, winners
from paddock.operators.ranking import global_rank, top_k, top_k_distinct
from paddock.operators.runs import SEGMENT, longest_from_segments, range_segments, segment_summary
from paddock.operators.streaks import distinct_wins, longest_runs, segmented_runs, win_order


def winning_combinations(results: DataFrame) -> DataFrame:
    """Wins per horse-jockey and per trainer-jockey partnership: combo, wins."""
    return count_by(partnership_keys(winners(results)), "combo")


def ranked_combinations(counts: DataFrame) -> DataFrame:
    """All partnership counts, most wins first, then combo: rank, combo, wins."""
    ranked = global_rank(counts, [F.col("wins").desc(), F.col("combo").asc()])
    return ranked.select("rank", "combo", "wins")


def starts(results: DataFrame) -> DataFrame:
    """Starts per horse (every row with a horse, whatever its position)."""
    return count_by(results.where(F.col("horse") != ""), "horse", name="races")


def top_raced_horses(results: DataFrame, k: int = 10) -> DataFrame:
    """The k highest distinct start counts, each shown with its greatest name."""
    return top_k_distinct(starts(results), "horse", "races", k).select("rank", "horse", "races")


def paid_runs(results: DataFrame) -> DataFrame:
    """Rows with a horse and a prize, with ``currency`` and ``prize_clp``."""
    paid = results.where((F.col("horse") != "") & (F.col("prize") != ""))
    return paid.withColumns({"currency": prize_currency("prize"), "prize_clp": prize_clp("prize")})


def horse_earnings(results: DataFrame) -> DataFrame:
    """Pesos won per horse, over every finishing position."""
    return paid_runs(results).groupBy("horse").agg(
        F.sum("prize_clp").cast("long").alias("earnings_clp")
    )


def top_earning_horses(results: DataFrame, k: int = 10) -> DataFrame:
    """The k horses with the most prize money in pesos: rank, horse, earnings_clp."""
    order = [F.col("earnings_clp").desc(), F.col("horse").asc()]
    return top_k(horse_earnings(results), order, k).select("rank", "horse", "earnings_clp")


def offspring(results: DataFrame) -> DataFrame:
    """Distinct horse names per sire, winners or not."""
    rows = results.where((F.col("horse") != "") & (F.col("sire") != ""))
    return rows.groupBy("sire").agg(F.count_distinct("horse").alias("offspring"))


def most_prolific_sires(results: DataFrame, k: int = 10) -> DataFrame:
    """The k sires with the most distinct offspring: rank, sire, offspring."""
    order = [F.col("offspring").desc(), F.col("sire").asc()]
    return top_k(offspring(results), order, k).select("rank", "sire", "offspring")


def wins_by_age(results: DataFrame) -> DataFrame:
    """Wins per age text (``3`` and ``03`` differ): age, wins."""
    return count_by(winners(results).where(F.col("age") != ""), "age")


def most_winning_age(results: DataFrame) -> DataFrame:
    """The age with the most wins, a tie going to the smallest age text."""
    return wins_by_age(results).orderBy(F.col("wins").desc(), F.col("age").asc()).limit(1)


def horse_wins(results: DataFrame) -> DataFrame:
    """Winning rows with a horse, with their ``win_order`` text."""
    wins = winners(results).where(F.col("horse") != "")
    return wins.withColumn("win_order", win_order())


def longest_win_streak(results: DataFrame) -> DataFrame:
    """Every winning horse's total wins and longest run of winning dates."""
    return longest_runs(horse_wins(results)).select("horse", "total_wins", "max_consecutive")


def consecutive_winners(results: DataFrame, min_streak: int = 3) -> DataFrame:
    """Horses with a run of at least ``min_streak`` winning dates, with a profile.

    The profile covers all of the horse's wins. It is present only when the
    first win (in win order) has a rating; its age is the first win's, the
    averages skip values that are not numbers and round half up to one
    decimal, and the main jockey and trainer are the first non-empty ones.
    """
    wins = horse_wins(results).withColumns(
        {"_w": decimal_value("weight"), "_r": decimal_value("rating")}
    )
    distinct = distinct_wins(
        wins,
        "horse",
        "win_order",
        "race_date",
        F.sum("_w").alias("w_sum"),
        F.count("_w").alias("w_n"),
        F.sum("_r").alias("r_sum"),
        F.count("_r").alias("r_n"),
        carry=["age", "jockey", "trainer", "rating"],
    )
    order = F.col("win_order")
    firsts = {c: F.min_by(c, order).alias(f"_s_{c}") for c in ("rating", "age")}
    named_first = {
        c: [
            F.min(F.when(F.col(c) != "", order)).alias(f"_s_{c}_order"),
            F.min_by(c, F.when(F.col(c) != "", order)).alias(f"_s_{c}"),
        ]
        for c in ("jockey", "trainer")
    }
    segment_aggs = [
        F.sum("copies").alias("_copies"),
        F.min(order).alias("_s_order"),
        *firsts.values(),
        *[F.sum(c).alias(f"_s_{c}") for c in ("w_sum", "w_n", "r_sum", "r_n")],
        *named_first["jockey"],
        *named_first["trainer"],
    ]
    key_aggs = [
        F.sum("_copies").cast("long").alias("total_wins"),
        F.min_by("_s_rating", "_s_order").alias("_first_rating"),
        F.min_by("_s_age", "_s_order").alias("_first_age"),
        F.try_divide(F.sum("_s_w_sum"), F.sum("_s_w_n")).alias("_avg_w"),
        F.try_divide(F.sum("_s_r_sum"), F.sum("_s_r_n")).alias("_avg_r"),
        F.min_by("_s_jockey", "_s_jockey_order").alias("_jockey"),
        F.min_by("_s_trainer", "_s_trainer_order").alias("_trainer"),
    ]
    per_horse = segmented_runs(
        distinct, "horse", "win_order", "race_date", segment_aggs, key_aggs
    ).where(F.col("max_consecutive") >= min_streak)
    has_profile = F.col("_first_rating") != ""

    def profile(c):
        return F.when(has_profile, c)

    return per_horse.select(
        "horse",
        "max_consecutive",
        "total_wins",
        has_profile.alias("has_profile"),
        profile(F.when(F.col("_first_age") != "", F.col("_first_age"))).alias("age"),
        profile(F.round("_avg_w", 1)).alias("avg_weight"),
        profile(F.col("_jockey")).alias("main_jockey"),
        profile(F.col("_trainer")).alias("main_trainer"),
        profile(F.round("_avg_r", 1)).alias("avg_rating"),
    )


def streaks_broken_by_losses(results: DataFrame, min_streak: int = 3) -> DataFrame:
    """Horses with at least ``min_streak`` straight wins, any other start ending a run.

    Starts are ordered by race date, then race id; repeated starts of one race
    are collapsed first, wins ahead of losses, so exact repeats never break a
    run. A run is then a stretch of all-win races plus the wins that open the
    next race. A horse's races are cut into ordered segments and folded, so no
    task holds all of one horse's races.
    """
    runs = results.where(F.col("horse") != "")
    per_race = runs.groupBy("horse", "race_date", "race_id").agg(
        F.count(F.lit(1)).alias("s"),
        F.sum(F.when(is_win(), 1).otherwise(0)).alias("w"),
    )
    segments = range_segments(per_race, "horse", ["race_date", "race_id"])
    w = Window.partitionBy("horse", SEGMENT).orderBy("race_date", "race_id")
    ends_run = F.col("s") != F.col("w")
    island = 1 + F.coalesce(
        F.sum(ends_run.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    per_island = (
        segments.withColumn("_island", island)
        .groupBy("horse", SEGMENT, "_island")
        .agg(
            F.sum("s").alias("s"),
            F.sum("w").alias("w"),
            F.max(ends_run.cast("int")).alias("_ended"),
        )
    )
    per_segment = per_island.groupBy("horse", SEGMENT).agg(
        segment_summary(
            F.lit(None),
            F.lit(None),
            F.max(F.when(F.col("_island") == 1, F.col("w"))),
            F.max(F.when(F.col("_island") > 1, F.col("w"))),
            F.sum("_ended") > 0,
            F.when(F.max_by("_ended", "_island") == 1, F.lit(0)).otherwise(F.max_by("w", "_island")),
        ).alias("_summary"),
        F.sum("s").alias("s"),
        F.sum("w").alias("w"),
    )
    per_horse = per_segment.groupBy("horse").agg(
        F.sum("s").cast("long").alias("starts"),
        F.sum("w").cast("long").alias("wins"),
        longest_from_segments(F.collect_list("_summary")).alias("max_consecutive"),
    )
    return per_horse.where(F.col("max_consecutive") >= min_streak)
