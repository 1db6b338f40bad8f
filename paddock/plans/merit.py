"""What runners are worth: horses of a season that no other outdoes, and runs rated by the clock.

Inputs are trimmed results tables with missing values as empty strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.dates import valid_date
from paddock.functions.money import prize_clp
from paddock.functions.text import seconds_of
from paddock.operators.partnerships import is_win


def unbeaten_profiles(results: DataFrame) -> DataFrame:
    """Horses that no other beats in a year's wins, prize money and youth at once.

    One horse beats another if it is at least as good in all three and better in one;
    equal horses don't beat each other. Ages are whole numbers, the greatest of the year
    counts, and rows without one are left out.

    Whether a horse stays depends on its three values alone, so a year is first reduced
    to the best earnings for each number of wins and age, and then to those that neither
    a younger horse with as many wins nor one of the same age with more wins matches.
    Only these few are compared with each other.
    """
    starts = results.select(
        F.year(valid_date("race_date")).alias("year"), "horse", is_win().alias("_won"),
        F.when(F.col("prize") != "", prize_clp("prize")).otherwise(F.lit(0).cast("long")).alias("_clp"),
        F.when(F.col("age").rlike(r"^[0-9]+\z"), F.col("age").try_cast("int")).alias("age"),
    ).where("horse != '' and year is not null and age is not null")
    horses = starts.groupBy("year", "horse").agg(
        F.count_if("_won").alias("wins"), F.sum("_clp").alias("earnings_clp"), F.max("age").alias("age")
    )
    best = horses.groupBy("year", "wins", "age").agg(F.max("earnings_clp").alias("earnings_clp"))
    younger = Window.partitionBy("year", "wins").orderBy("age").rowsBetween(Window.unboundedPreceding, -1)
    busier = Window.partitionBy("year", "age").orderBy(F.desc("wins")).rowsBetween(Window.unboundedPreceding, -1)
    for others in (younger, busier):
        matched = F.max("earnings_clp").over(others) >= F.col("earnings_clp")
        best = best.withColumn("_matched", F.coalesce(matched, F.lit(False))).where("not _matched").drop("_matched")
    beaten = F.expr("""
        a.year = b.year and b.wins >= a.wins and b.age <= a.age and b.earnings_clp >= a.earnings_clp
        and (b.wins > a.wins or b.age < a.age or b.earnings_clp > a.earnings_clp)
    """)
    unbeaten = best.alias("a").join(best.alias("b"), beaten, "left_anti")
    return horses.join(unbeaten, ["year", "wins", "earnings_clp", "age"], "left_semi").select(
        "year", "horse", "wins", "earnings_clp", "age"
    )


def speed_figures(results: DataFrame) -> DataFrame:
    """Every timed run against the usual time for its course and distance on that day's ground.

    ``par_seconds`` is the median time of winners over the course, race type and distance;
    ``going_factor`` the median of winners' times over their par at the course on the day,
    above 1 on slow ground. A ``figure`` of 100 is a run as fast as expected, more is faster.
    Runs without a readable time, or without a winner to compare with, are left out.

    Times are counted before their median is taken, so a busy course costs no more than
    its number of different times.
    """
    runs = results.where("course != '' and race_type != '' and distance != ''").select(
        "runner_id", "course", "race_type", "distance", valid_date("race_date").alias("_day"),
        seconds_of("race_time").alias("_seconds"), is_win().alias("_won"),
    ).where("_day is not null and _seconds > 0")
    trip = ["course", "race_type", "distance"]
    times = runs.where("_won").groupBy(*trip, "_day", "_seconds").agg(F.count(F.lit(1)).alias("_n"))
    median = lambda value: F.percentile(value, F.lit(0.5), F.col("_n"))
    pars = (
        times.groupBy(*trip, "_seconds").agg(F.sum("_n").alias("_n"))
        .groupBy(*trip).agg(median(F.col("_seconds")).alias("par_seconds"))
    )
    going = (
        times.join(pars, trip).groupBy("course", "_day")
        .agg(median(F.col("_seconds") / F.col("par_seconds")).alias("going_factor"))
    )
    figure = 100 * F.col("par_seconds") * F.col("going_factor") / F.col("_seconds")
    return runs.join(pars, trip).join(going, ["course", "_day"]).select(
        "runner_id", "par_seconds", "going_factor", figure.alias("figure")
    )
