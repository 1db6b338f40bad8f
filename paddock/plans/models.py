"""Learned models of race outcomes: win probability and finishing order.

Features are built with Spark expressions from the runner's own record (age,
weight, official rating, field size) and from form known before the race:
the horse's earlier starts and wins, and the jockey's and trainer's starts
and wins over the previous 365 days. Form is counted on one row per
(person, day), which bounds each window by the racing calendar however many
rides a busy jockey has, and is then joined back by (person, day).

Races on or after a cut-off date (the 80th percentile of race days) are held
out; models are fitted on the earlier races with ``pyspark.ml``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.text import decimal_value
from paddock.operators.partnerships import is_win
from paddock.operators.runs import number_within
from paddock.sources.storage import shared_folder

FEATURES = [
    "age_num", "weight_lbs", "rating_num", "rating_missing", "field_size",
    "horse_starts", "horse_win_rate", "jockey_win_rate", "trainer_win_rate",
]
FORM_DAYS = 365
HOLD_OUT_QUANTILE = 0.8


def weight_in_pounds(weight: Column) -> Column:
    """``133`` or stones-pounds ``9-7`` (9 * 14 + 7) as pounds."""
    stones = F.regexp_extract(weight, r"^([0-9]+)-([0-9]+)$", 1)
    pounds = F.regexp_extract(weight, r"^([0-9]+)-([0-9]+)$", 2)
    return F.when(stones != "", stones.cast("double") * 14 + pounds.cast("double")).otherwise(
        decimal_value(weight)
    )


def _race_day(date: Column) -> Column:
    day = F.when(date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(date, "yyyy-MM-dd"))
    return F.datediff(day, F.lit("1970-01-01").cast("date"))


def _recent_form(rows: DataFrame, who: str, days: int) -> DataFrame:
    """Starts and wins of ``who`` in the ``days`` before each of its race days."""
    daily = rows.where(F.col(who) != "").groupBy(who, "day").agg(
        F.count(F.lit(1)).alias("_starts"), F.sum("_won").alias("_wins")
    )
    w = Window.partitionBy(who).orderBy("day").rangeBetween(-days, -1)
    return daily.select(
        who,
        "day",
        F.coalesce(F.sum("_starts").over(w), F.lit(0)).alias(f"{who}_recent_starts"),
        F.coalesce(F.sum("_wins").over(w), F.lit(0)).alias(f"{who}_recent_wins"),
    )


def runner_features(results: DataFrame) -> DataFrame:
    """One row per dated runner with a horse: features, ``won`` and ``place``."""
    rows = results.where((F.col("horse") != "") & (F.col("race_id") != "")).select(
        "runner_id", "race_id", "horse", "jockey", "trainer",
        _race_day(F.col("race_date")).alias("day"),
        is_win().cast("int").alias("_won"),
        F.regexp_extract("pos", r"^[0-9]+", 0).alias("_place"),
        decimal_value("age").alias("age_num"),
        weight_in_pounds(F.col("weight")).alias("weight_lbs"),
        decimal_value("rating").alias("rating_num"),
        decimal_value("ran").alias("field_size"),
    ).where(F.col("day").isNotNull())
    horse_daily = rows.groupBy("horse", "day").agg(
        F.count(F.lit(1)).alias("_starts"), F.sum("_won").alias("_wins")
    )
    before = Window.partitionBy("horse").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    horse_form = horse_daily.select(
        "horse", "day",
        F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("horse_starts"),
        F.coalesce(F.sum("_wins").over(before), F.lit(0)).alias("horse_wins"),
    )
    # Form tables have nearly as many rows as there are runners: too many to copy to every task.
    joined = (
        rows.join(horse_form.hint("merge"), ["horse", "day"], "left")
        .join(_recent_form(rows, "jockey", FORM_DAYS).hint("merge"), ["jockey", "day"], "left")
        .join(_recent_form(rows, "trainer", FORM_DAYS).hint("merge"), ["trainer", "day"], "left")
    )

    def rate(wins: str, starts: str) -> Column:
        # Shrunk towards a one-in-ten win rate for people with little history.
        return (F.coalesce(F.col(wins), F.lit(0)) + 1.0) / (F.coalesce(F.col(starts), F.lit(0)) + 10.0)

    return joined.select(
        "runner_id", "race_id", "horse", "day",
        (F.col("_won") == 1).alias("won"),
        F.when(F.col("_place") != "", F.col("_place").try_cast("int")).alias("place"),
        F.coalesce("age_num", F.lit(4.0)).alias("age_num"),
        F.coalesce("weight_lbs", F.lit(140.0)).alias("weight_lbs"),
        F.coalesce("rating_num", F.lit(0.0)).alias("rating_num"),
        F.col("rating_num").isNull().cast("double").alias("rating_missing"),
        F.coalesce("field_size", F.lit(10.0)).alias("field_size"),
        F.coalesce("horse_starts", F.lit(0)).cast("double").alias("horse_starts"),
        rate("horse_wins", "horse_starts").alias("horse_win_rate"),
        rate("jockey_recent_wins", "jockey_recent_starts").alias("jockey_win_rate"),
        rate("trainer_recent_wins", "trainer_recent_starts").alias("trainer_win_rate"),
    )


def with_split(features: DataFrame) -> DataFrame:
    """Add ``split``: `test` from the hold-out cut-off day on, else `train`.

    The cut-off is one number from a distributed quantile sketch.
    """
    cut = features.agg(F.percentile_approx("day", HOLD_OUT_QUANTILE)).first()[0]
    test = F.col("day") >= F.lit(cut) if cut is not None else F.lit(False)
    return features.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train")))


def _stages(estimator) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        estimator,
    ])


def win_probability_model(results: DataFrame) -> DataFrame:
    """Each runner's fitted chance of winning, from a logistic regression.

    Returns runner_id, race_id, horse, split, won and p_win; ``p_race`` scales
    the chances of one race's runners to sum to one.
    """
    shared_folder(results.sparkSession)
    features = runner_features(results).checkpoint(eager=True)
    data = with_split(features).withColumn("label", F.col("won").cast("double"))
    train, steps = data.where(F.col("split") == "train"), 50
    while True:
        model = _stages(LogisticRegression(maxIter=steps, regParam=0.001)).fit(train)
        if model.stages[-1].summary.totalIterations < steps:
            break
        steps *= 2  # not settled yet
    scored = model.transform(data).withColumn("p_win", vector_to_array("probability")[1])
    per_race = scored.groupBy("race_id").agg(F.sum("p_win").alias("_race_p"))
    return scored.join(per_race, "race_id").select(
        "runner_id", "race_id", "horse", "split", "won", "p_win",
        (F.col("p_win") / F.col("_race_p")).alias("p_race"),
    )


def finishing_position_model(results: DataFrame) -> DataFrame:
    """Predicted finishing order in every race, from a linear model of finish share.

    The target is the share of the field a placed runner beat; runners are
    then ordered in their race by predicted share. Returns runner_id, race_id,
    horse, split, place and predicted_place.
    """
    shared_folder(results.sparkSession)
    data = with_split(runner_features(results).checkpoint(eager=True))
    share = (F.col("place") - 1) / F.greatest(F.col("field_size") - 1, F.lit(1.0))
    train = data.where((F.col("split") == "train") & F.col("place").isNotNull()).withColumn(
        "label", F.least(share, F.lit(1.0))
    )
    model = _stages(LinearRegression(maxIter=50, regParam=0.001)).fit(train)
    scored = model.transform(data).select("runner_id", "race_id", "horse", "split", "place", "prediction")
    ordered = number_within(scored, "race_id", ["prediction", "runner_id"], "predicted_place")
    return ordered.select("runner_id", "race_id", "horse", "split", "place", "predicted_place")

