"""Descriptive statistics over a named results table: strike rates, earnings,
offspring, careers and per-year breakdowns.

Inputs are trimmed tables with missing values as empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.money import prize_clp
from paddock.operators.partnerships import (
    count_by,
    is_win,
    partnership_combos,
    partnership_keys,
    winners,
)
from paddock.operators.runs import running_totals
from paddock.operators.ranking import rank_with_ties, ties_at_top_per_group, top_k_per_group
from paddock.operators.streaks import longest_runs
from paddock.plans.results import horse_wins, paid_runs, starts
from paddock.sources.storage import shared_folder


def _win_count():
    return F.sum(F.when(is_win(), 1).otherwise(0)).cast("long")


def _year(date: str = "race_date"):
    return F.substring(F.col(date), 1, 4)


def _dated(df: DataFrame, date: str = "race_date") -> DataFrame:
    """Rows whose race date has at least four characters, with ``year``."""
    return df.where(F.length(date) >= 4).withColumn("year", _year(date))


def distinct_winners_per_jockey(results: DataFrame) -> DataFrame:
    """Per jockey: wins with a horse, and how many different horses won them."""
    wins = winners(results).where((F.col("horse") != "") & (F.col("jockey") != ""))
    return wins.groupBy("jockey").agg(
        F.count(F.lit(1)).alias("wins"), F.count_distinct("horse").alias("horses")
    )


def partnership_wins_per_year(results: DataFrame) -> DataFrame:
    """Partnership wins per year (first four characters of the race date)."""
    keys = partnership_keys(_dated(winners(results)), keep=["year"])
    return count_by(keys, "year", "combo").select("year", "combo", "wins")


def _strike_rates(results: DataFrame, who: str, starts_name: str) -> DataFrame:
    rows = results.where(F.col(who) != "")
    agg = rows.groupBy(who).agg(F.count(F.lit(1)).alias(starts_name), _win_count().alias("wins"))
    return agg.withColumn("strike_rate", F.col("wins") / F.col(starts_name))


def jockey_strike_rates(results: DataFrame) -> DataFrame:
    """Rides, wins and win share of every jockey (claims are part of the name)."""
    return _strike_rates(results, "jockey", "rides")


def trainer_strike_rates(results: DataFrame) -> DataFrame:
    """Runners, wins and win share of every trainer."""
    return _strike_rates(results, "trainer", "runners")


def partnership_strike_rates(results: DataFrame) -> DataFrame:
    """Rides, wins and win share of every partnership, won or not."""
    keys = results.select(is_win().alias("_win"), F.explode(partnership_combos()).alias("combo"))
    agg = keys.groupBy("combo").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum(F.when(F.col("_win"), 1).otherwise(0)).cast("long").alias("wins"),
    )
    return agg.withColumn("strike_rate", F.col("wins") / F.col("rides"))


def earnings_by_sire(results: DataFrame) -> DataFrame:
    """Pesos won by each sire's offspring, paid runs, and distinct earners."""
    paid = paid_runs(results).where(F.col("sire") != "")
    per_horse = paid.groupBy("sire", "horse").agg(
        F.sum("prize_clp").alias("_clp"), F.count(F.lit(1)).alias("_n")
    )
    return per_horse.groupBy("sire").agg(
        F.sum("_clp").cast("long").alias("earnings_clp"),
        F.sum("_n").cast("long").alias("paid_runs"),
        F.count(F.lit(1)).alias("offspring"),
    )


def earnings_by_jockey(results: DataFrame) -> DataFrame:
    """Pesos earned by the horses each jockey rode, and paid runs."""
    paid = paid_runs(results).where(F.col("jockey") != "")
    return paid.groupBy("jockey").agg(
        F.sum("prize_clp").cast("long").alias("earnings_clp"),
        F.count(F.lit(1)).alias("paid_runs"),
    )


def winning_offspring_per_sire(results: DataFrame) -> DataFrame:
    """Per sire: distinct offspring, distinct winning offspring and their share.

    Rows are first reduced to one per (sire, horse), which spreads a sire with
    very many runners over many tasks.
    """
    rows = results.where((F.col("horse") != "") & (F.col("sire") != ""))
    per_horse = rows.groupBy("sire", "horse").agg(F.max(is_win().cast("int")).alias("_won"))
    agg = per_horse.groupBy("sire").agg(
        F.count(F.lit(1)).alias("offspring"), F.sum("_won").cast("long").alias("winners")
    )
    return agg.withColumn("win_share", F.col("winners") / F.col("offspring"))


def horse_career_summary(results: DataFrame) -> DataFrame:
    """One row per horse: starts, wins, pesos, first and last date, longest run."""
    rows = results.where(F.col("horse") != "")
    paid = F.when(F.col("prize") != "", F.col("prize_clp"))
    dated = F.when(F.col("race_date") != "", F.col("race_date"))
    career = (
        rows.withColumn("prize_clp", prize_clp("prize"))
        .groupBy("horse")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            _win_count().alias("wins"),
            F.coalesce(F.sum(paid), F.lit(0)).cast("long").alias("earnings_clp"),
            F.min(dated).alias("first_date"),
            F.max(dated).alias("last_date"),
        )
    )
    runs = longest_runs(horse_wins(results)).select("horse", "max_consecutive")
    return career.join(runs, "horse", "left").select(
        "horse",
        "starts",
        "wins",
        "earnings_clp",
        "first_date",
        "last_date",
        F.coalesce("max_consecutive", F.lit(0).cast("long")).alias("max_consecutive"),
    )


def wins_by_age_per_year(results: DataFrame) -> DataFrame:
    """Wins per (year, age text)."""
    wins = _dated(winners(results).where(F.col("age") != ""))
    return count_by(wins, "year", "age")


def cumulative_earnings_by_horse(results: DataFrame) -> DataFrame:
    """Each horse's running pesos, race by race (date, race id, runner id).

    A horse's rows are cut into ordered segments, so a horse with a large
    share of all rows is numbered by many tasks.
    """
    paid = paid_runs(results).select("runner_id", "horse", "race_date", "race_id", "prize_clp")
    ordered = running_totals(
        paid, "horse", ["race_date", "race_id", "runner_id"], "prize_clp", "race_no", "running_clp"
    )
    return ordered.select("runner_id", "horse", "race_no", "prize_clp", "running_clp")


def top_earners_per_sire(results: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-earning offspring of every sire."""
    paid = paid_runs(results).where(F.col("sire") != "")
    per_horse = paid.groupBy("sire", "horse").agg(
        F.sum("prize_clp").cast("long").alias("earnings_clp")
    )
    order = [F.col("earnings_clp").desc(), F.col("horse").asc()]
    best = top_k_per_group(per_horse, ["sire"], order, k)
    return best.select("sire", "rank", "horse", "earnings_clp")


def most_raced_horse_per_year(results: DataFrame) -> DataFrame:
    """The horse or horses with the most starts in each year, ties kept."""
    rows = _dated(results.where(F.col("horse") != ""))
    per_horse = count_by(rows, "year", "horse", name="races")
    return ties_at_top_per_group(per_horse, ["year"], "races").select("year", "horse", "races")


def top_raced_horses_with_ties(results: DataFrame, k: int = 10) -> DataFrame:
    """Horses ranked by starts, keeping every horse tied within the top k."""
    return rank_with_ties(starts(results), "races", k).select("horse", "rank", "races")


def age_win_share(results: DataFrame) -> DataFrame:
    """Starts, wins and win share at each age text."""
    rows = results.where(F.col("age") != "")
    agg = rows.groupBy("age").agg(F.count(F.lit(1)).alias("starts"), _win_count().alias("wins"))
    return agg.withColumn("win_share", F.col("wins") / F.col("starts"))


def modal_partners(results: DataFrame, horses: DataFrame) -> DataFrame:
    """For the given horses, the jockey and trainer on most of their wins.

    A tie goes to the smallest name; a horse whose wins all lack a name gets
    NULL with a count of 0. The horses are computed once and written to the
    shared folder; both partners come from one reading of the wins.
    """
    shared_folder(results.sparkSession)
    horses = horses.select("horse").checkpoint(eager=True)
    wins = winners(results).join(horses, "horse", "left_semi")
    names = F.explode(F.create_map(F.lit("jockey"), "jockey", F.lit("trainer"), "trainer")).alias("role", "name")
    per_name = count_by(wins.select("horse", names).where("name != ''"), "horse", "role", "name")
    first = top_k_per_group(per_name, ["horse", "role"], [F.col("wins").desc(), F.col("name").asc()], 1)

    def of(role: str, column: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col(column)))

    partners = first.groupBy("horse").agg(
        of("jockey", "name").alias("main_jockey"), of("jockey", "wins").alias("jockey_wins"),
        of("trainer", "name").alias("main_trainer"), of("trainer", "wins").alias("trainer_wins"),
    )
    return (
        horses.join(partners, "horse", "left")
        .fillna(0, ["jockey_wins", "trainer_wins"])
        .select("horse", "main_jockey", "jockey_wins", "main_trainer", "trainer_wins")
    )


def draw_bias_by_course(results: DataFrame) -> DataFrame:
    """Runners, wins and win share per (course, stall draw) in Flat races.

    Only rows whose draw is a whole number count; draws are compared as
    numbers, so ``07`` and ``7`` are one stall.
    """
    flat = results.where(
        (F.col("race_type") == "Flat")
        & (F.col("course") != "")
        & F.col("draw").rlike(r"^[0-9]+$")
        & F.col("draw").try_cast("int").isNotNull()
    )
    agg = flat.groupBy("course", F.col("draw").cast("int").alias("draw")).agg(
        F.count(F.lit(1)).alias("runners"), _win_count().alias("wins")
    )
    return agg.withColumn("win_share", F.col("wins") / F.col("runners"))


def favourite_win_rates(results: DataFrame) -> DataFrame:
    """How often the favourite wins, per race type.

    The favourites of a race are its runners with the shortest decimal odds
    (ties all count). The shortest price per race is a partial aggregate, and
    the favourites are picked with a semi-join on (race, price), so even a
    race id shared by a huge number of rows is never gathered into one task.
    """
    odds = F.when(F.col("dec_odds").rlike(r"^[0-9]+([.][0-9]+)?\z"), F.col("dec_odds").try_cast("double"))
    priced = results.where(F.col("race_id") != "").withColumn("_odds", odds).where(
        F.col("_odds").isNotNull()
    )
    shortest = priced.groupBy("race_id").agg(F.min("_odds").alias("_odds"))
    favourites = priced.join(shortest, ["race_id", "_odds"], "left_semi")
    agg = favourites.groupBy("race_type").agg(
        F.count_distinct("race_id").alias("races"),
        F.count(F.lit(1)).alias("favourites"),
        _win_count().alias("favourite_wins"),
    )
    return agg.withColumn("strike_rate", F.col("favourite_wins") / F.col("favourites"))


def jockey_recent_form(results: DataFrame, days: int = 365) -> DataFrame:
    """Starts and wins of each jockey in the ``days`` before every day they rode.

    One row per (jockey, race_date); the day itself does not count. Rows
    without a jockey or a valid ``YYYY-MM-DD`` date are ignored. The window runs
    over one row per jockey and day, not over starts.
    """
    date = F.when(
        F.col("race_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("race_date", "yyyy-MM-dd")
    )
    daily = (
        results.where(F.col("jockey") != "")
        .groupBy("jockey", date.alias("race_date"))
        .agg(F.count(F.lit(1)).alias("_starts"), _win_count().alias("_wins"))
        .where(F.col("race_date").isNotNull())
    )
    day = F.unix_date("race_date")
    before = Window.partitionBy("jockey").orderBy(day).rangeBetween(-days, -1)
    return daily.select(
        "jockey", "race_date",
        F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("starts"),
        F.coalesce(F.sum("_wins").over(before), F.lit(0)).alias("wins"),
    )


def course_going_win_rates(results: DataFrame) -> DataFrame:
    """Win share of favourites and of top-rated runners, by course and going.

    A race is one (race_id, course, going). Its favourites have the smallest
    decimal odds, its top-rated runners the greatest official rating; all tied
    rows count. Rows of a race are first collapsed to one row per odds (or
    rating) with their number and wins, so the best value is picked among few.
    """
    race = ["race_id", "course", "going"]
    known = results.where((F.col("race_id") != "") & (F.col("course") != "") & (F.col("going") != ""))

    def best(value: str, sign: int, rows: str, wins: str) -> DataFrame:
        number = F.when(F.col(value).rlike(r"^[0-9]+([.][0-9]+)?\z"), sign * F.col(value).try_cast("double"))
        tied = known.groupBy(*race, number.alias("_value")).agg(
            F.count(F.lit(1)).alias("_rows"), _win_count().alias("_wins")
        )
        first = tied.where("_value is not null").groupBy(*race).agg(
            F.min(F.struct("_value", "_rows", "_wins")).alias("_first")
        )
        return first.groupBy("course", "going").agg(
            F.sum("_first._rows").alias(rows), F.sum("_first._wins").alias(wins)
        )

    favourites = best("dec_odds", 1, "favourites", "favourite_wins")
    rated = best("rating", -1, "top_rated", "top_rated_wins")
    groups = known.select("course", "going").distinct()
    joined = groups.join(favourites, ["course", "going"], "left").join(rated, ["course", "going"], "left")
    joined = joined.fillna(0, ["favourites", "favourite_wins", "top_rated", "top_rated_wins"])
    return joined.select(
        "course", "going", "favourites", "favourite_wins",
        F.try_divide("favourite_wins", "favourites").alias("favourite_win_share"),
        "top_rated", "top_rated_wins", F.try_divide("top_rated_wins", "top_rated").alias("top_rated_win_share"),
    )
