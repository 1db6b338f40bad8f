"""When runners were seen: form lines, lengths of careers, and bookings that cannot be."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.dates import valid_date
from paddock.functions.text import seconds_of
from paddock.operators.intervals import last_day_before, overlapping

#: Racing runs from 11:00 in the morning to 10:59 in the evening.
RACING_SECONDS = 12 * 3600


def last_run_before_each_race(results: DataFrame) -> DataFrame:
    """Every start with its horse's last earlier racing day.

    Adds last_date, the horse's first row of that day (last_runner_id and last_pos) and
    days_off; all are NULL on a horse's first day. Starts of the same day never count.
    """
    starts = results.select("runner_id", "horse", "pos", valid_date("race_date").alias("day"))
    starts = starts.where("horse != '' and day is not null")
    first = F.min(F.struct("runner_id", "pos"))
    found = last_day_before(starts, "horse", "day", first, "last")
    return found.select(
        "runner_id", F.col("last.day").alias("last_date"), F.col("last._kept.runner_id").alias("last_runner_id"),
        F.nullif("last._kept.pos", F.lit("")).alias("last_pos"), F.date_diff("day", "last.day").alias("days_off"),
    )


def jockeys_booked_twice(results: DataFrame) -> DataFrame:
    """Races in which a jockey rode at the same time: one row per jockey, day and pair of races.

    A ride lasts from its off time for its race time, both ends included; an unreadable
    race time counts as 0. overlap_seconds is the longest time that two rides share.
    """
    hour = F.split_part("off_time", F.lit(":"), F.lit(1)).try_cast("int")
    minute = F.split_part("off_time", F.lit(":"), F.lit(2)).try_cast("int")
    rides = results.where((F.col("jockey") != "") & (F.col("race_id") != "")).where(
        F.col("off_time").rlike(r"^([1-9]|1[0-2]):[0-5][0-9]\z")
    )
    rides = rides.select(
        "jockey", valid_date("race_date").alias("race_date"), "race_id",
        ((hour + 1) % 12 * 3600 + minute * 60).cast("double").alias("off"),
        F.coalesce(seconds_of("race_time"), F.lit(0.0)).alias("lasts"),
    ).where("race_date is not null")
    # Repeated rows, and all runners that one jockey is down for in a race, are one ride.
    rides = rides.groupBy("jockey", "race_date", "race_id", "off").agg(F.max("lasts").alias("lasts"))
    pairs = overlapping(rides, ["jockey", "race_date"], "off", "lasts", 600.0, float(RACING_SECONDS))
    shared = F.least(F.expr("a.lasts - (b.off - a.off)"), F.col("b.lasts"))
    return (
        pairs.where("a.race_id != b.race_id")
        .groupBy(
            "jockey", "race_date", F.least("a.race_id", "b.race_id").alias("first_race_id"),
            F.greatest("a.race_id", "b.race_id").alias("second_race_id"),
        )
        .agg(F.max(shared).alias("overlap_seconds"))
    )


def career_survival(results: DataFrame, quiet: int = 365) -> DataFrame:
    """How long careers last, by the race type they began with (the product-limit estimate).

    A career has ended if its last start lies more than ``quiet`` days before the latest
    start of any horse; others are still open and count only as long as they were seen.
    One row for each first_type and number of days at which careers ended: at_risk careers
    lasted at least as long, ended of them ended then, and survival is the share expected
    to last longer.
    """
    starts = results.select("horse", "race_type", valid_date("race_date").alias("day"))
    starts = starts.where("horse != '' and day is not null")
    careers = starts.groupBy("horse").agg(
        F.min(F.struct("day", "race_type")).alias("first"), F.max("day").alias("last")
    )
    latest = starts.agg(F.max("day").alias("latest"))  # one row
    gone = F.date_diff("latest", "last") > quiet
    # One row for each length in days, of which the calendar has few.
    lengths = careers.crossJoin(F.broadcast(latest)).groupBy(
        F.col("first.race_type").alias("first_type"), F.date_diff("last", "first.day").alias("days")
    ).agg(F.count(F.lit(1)).alias("careers"), F.count_if(gone).alias("ended"))
    own = Window.partitionBy("first_type")
    at_risk = F.sum("careers").over(own.orderBy(F.desc("days")))
    left = 1 - F.col("ended") / F.col("at_risk")
    return (
        lengths.withColumn("at_risk", at_risk).where("ended > 0")
        .withColumn("survival", F.product(left).over(own.orderBy("days")))
        .select("first_type", "days", "at_risk", "ended", "survival")
    )
