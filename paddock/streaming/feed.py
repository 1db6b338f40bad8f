"""Feed analyses: the project's counts and checks kept current as lines arrive.

Each analysis has a ``*_stream`` function, a pure transformation of the feed
stream, and a ``run_*`` function that starts it with a checkpoint folder,
processes what has arrived and returns the resulting table. Running again
with the same folders resumes from the checkpoint: no row is lost or counted
twice. The stated results do not depend on how the feed is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.dates import valid_date
from paddock.functions.money import prize_clp
from paddock.functions.text import clean, field, leading_fields, split_fields
from paddock.operators.partnerships import partnership_combos
from paddock.operators.ranking import top_k
from paddock.operators.runs import number_within
from paddock.operators.streaks import longest_runs, win_order
from paddock.sources.lines import (
    ANALYSIS_FIELDS,
    RECORD_WIDTH,
    admitted,
    empty_as_null,
    ingest_reason,
    result_record,
)
from paddock.sources.results import RESULT_FIELDS
from paddock.sources.storage import shared_folder
from paddock.streaming.tables import (
    BATCH_COLUMN,
    batch_ids,
    columns,
    feed_stream,
    keyed_table_writer,
    newest_rows,
    read_appended,
    run_until_caught_up,
)


def _parsed(feed: DataFrame, *keep: str) -> DataFrame:
    """Feed rows with admission flags and the eleven fields (empty when absent)."""
    split = feed.select(*keep, "line", leading_fields("line", RECORD_WIDTH).alias("fields"))
    return split.select(
        *keep,
        admitted("for_partnerships").alias("for_partnerships"),
        admitted("for_prizes").alias("for_prizes"),
        admitted("for_ages").alias("for_ages"),
        *[F.coalesce(field("fields", i), F.lit("")).alias(n) for n, i in ANALYSIS_FIELDS.items()],
    )


def _start(stream: DataFrame, out: str, mode: str, writer=None, fmt: str = "parquet"):
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", f"{out}/_checkpoint")
    if writer is not None:
        w = w.foreachBatch(writer)
    else:
        w = w.format(fmt).option("path", f"{out}/table")
    run_until_caught_up(w)


# --- running totals ---------------------------------------------------------------


def partnership_wins_stream(feed: DataFrame) -> DataFrame:
    """Running wins per partnership key, every delivery counted."""
    wins = _parsed(feed).where(F.col("for_partnerships") & (F.col("pos") == "1"))
    keys = wins.select(F.explode(partnership_combos()).alias("combo"))
    return keys.groupBy("combo").agg(F.count(F.lit(1)).alias("wins"))


PARTNERSHIP_WINS_SCHEMA = columns("combo STRING, wins BIGINT")


def run_partnership_wins(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Keep partnership win totals in ``<out>/table``; returns the current totals."""
    _start(partnership_wins_stream(feed_stream(spark, source, max_files)), out, "update",
           keyed_table_writer(f"{out}/table", ["combo"], PARTNERSHIP_WINS_SCHEMA))
    return newest_rows(spark, f"{out}/table", ["combo"], PARTNERSHIP_WINS_SCHEMA)


def wins_by_age_stream(feed: DataFrame) -> DataFrame:
    """Running wins per age text."""
    wins = _parsed(feed).where(F.col("for_ages") & (F.col("pos") == "1") & (F.col("age") != ""))
    return wins.groupBy("age").agg(F.count(F.lit(1)).alias("wins"))


WINS_BY_AGE_SCHEMA = columns("age STRING, wins BIGINT")


def run_wins_by_age(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    _start(wins_by_age_stream(feed_stream(spark, source, max_files)), out, "update",
           keyed_table_writer(f"{out}/table", ["age"], WINS_BY_AGE_SCHEMA))
    return newest_rows(spark, f"{out}/table", ["age"], WINS_BY_AGE_SCHEMA)


def earnings_stream(feed: DataFrame) -> DataFrame:
    """Running pesos per horse over admitted lines with a horse and a prize."""
    paid = _parsed(feed).where(
        F.col("for_prizes") & (F.col("horse") != "") & (F.col("prize") != "")
    )
    return paid.groupBy("horse").agg(F.sum(prize_clp("prize")).cast("long").alias("earnings_clp"))


EARNINGS_SCHEMA = columns("horse STRING, earnings_clp BIGINT")


TOP_EARNERS_SCHEMA = columns("rank BIGINT, horse STRING, earnings_clp BIGINT")


def _top_earners_writer(out: str, k: int):
    """Write each batch's updated totals, then the new top k.

    Totals only grow (a prize is never negative), so a horse can enter the
    top k only in a batch that updated it: the new top k is the best k of
    the previous top k and this batch's updated totals, ten rows and the
    batch's own, never the whole table.
    """
    totals = keyed_table_writer(f"{out}/table", ["horse"], EARNINGS_SCHEMA)
    order = [F.col("earnings_clp").desc(), F.col("horse").asc()]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals(batch, batch_id)
        updated = spark.read.schema(EARNINGS_SCHEMA).parquet(f"{out}/table/{BATCH_COLUMN}={batch_id}")
        top_path = f"{out}/top"
        candidates = updated.select("horse", "earnings_clp")
        earlier = [n for n in batch_ids(spark, top_path) if n < batch_id]
        if earlier:
            previous = spark.read.schema(TOP_EARNERS_SCHEMA).parquet(f"{top_path}/{BATCH_COLUMN}={earlier[-1]}")
            previous = previous.select("horse", "earnings_clp").join(updated, "horse", "left_anti")
            candidates = candidates.unionByName(previous)
        best = top_k(candidates, order, k).select("rank", "horse", "earnings_clp")
        best.write.mode("overwrite").parquet(f"{top_path}/{BATCH_COLUMN}={batch_id}")

    return write


def run_top_earning_horses(
    spark: SparkSession, source: str, out: str, max_files: int | None = None, k: int = 10
) -> DataFrame:
    """Keep pesos per horse and the k best current; returns rank, horse, earnings_clp."""
    _start(earnings_stream(feed_stream(spark, source, max_files)), out, "update",
           _top_earners_writer(out, k))
    written = batch_ids(spark, f"{out}/top")
    if not written:
        return spark.createDataFrame([], TOP_EARNERS_SCHEMA)
    return spark.read.schema(TOP_EARNERS_SCHEMA).parquet(f"{out}/top/{BATCH_COLUMN}={written[-1]}")


def wins_per_race_day_stream(feed: DataFrame) -> DataFrame:
    """Running wins per race-date text, and how many arrived after race day."""
    wins = _parsed(feed, "received_at").where(F.col("for_partnerships") & (F.col("pos") == "1"))
    late = F.coalesce(F.to_date("received_at") > valid_date("race_date"), F.lit(False))
    return wins.groupBy("race_date").agg(
        F.count(F.lit(1)).alias("wins"), F.sum(late.cast("long")).alias("late_wins")
    )


WINS_PER_RACE_DAY_SCHEMA = columns("race_date STRING, wins BIGINT, late_wins BIGINT")


def run_wins_per_race_day(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    _start(wins_per_race_day_stream(feed_stream(spark, source, max_files)), out, "update",
           keyed_table_writer(f"{out}/table", ["race_date"], WINS_PER_RACE_DAY_SCHEMA))
    return newest_rows(spark, f"{out}/table", ["race_date"], WINS_PER_RACE_DAY_SCHEMA)


def late_results_stream(feed: DataFrame) -> DataFrame:
    """What late winning lines add to each running total, per day of arrival.

    A line is late when it arrives after its race day. It adds one to the total of
    its race day, of its age and of each of its partnerships, where known.
    """
    wins = _parsed(feed, "received_at").where(F.col("for_partnerships") & (F.col("pos") == "1"))
    arrival = F.to_date("received_at")
    late = wins.where(arrival > valid_date("race_date"))

    def change(total: str, key: Column) -> Column:
        return F.struct(F.lit(total).alias("total"), key.alias("total_key"))

    changes = F.concat(
        F.array(change("race_day", F.col("race_date"))),
        F.when(F.col("age") != "", F.array(change("age", F.col("age")))).otherwise(F.array()),
        F.transform(partnership_combos(), lambda combo: change("partnership", combo)),
    )
    rows = late.select(arrival.alias("arrival_date"), F.inline(changes))
    return rows.groupBy("arrival_date", "total", "total_key").agg(F.count(F.lit(1)).alias("added"))


LATE_RESULTS_SCHEMA = columns("arrival_date DATE, total STRING, total_key STRING, added BIGINT")


def run_late_results(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Keep the late additions current; each row also has its day's late wins."""
    keys = ["arrival_date", "total", "total_key"]
    _start(late_results_stream(feed_stream(spark, source, max_files)), out, "update",
           keyed_table_writer(f"{out}/table", keys, LATE_RESULTS_SCHEMA))
    table = newest_rows(spark, f"{out}/table", keys, LATE_RESULTS_SCHEMA)
    # Every late line adds to exactly one race day.
    late_wins = table.where("total = 'race_day'").groupBy("arrival_date").agg(F.sum("added").alias("late_wins"))
    return table.join(late_wins, "arrival_date").select(*LATE_RESULTS_SCHEMA.names, "late_wins")


def race_arrivals_stream(feed: DataFrame) -> DataFrame:
    """Per race and horse: the first arrival, and the largest field size stated."""
    split = feed.select("received_at", leading_fields("line", RECORD_WIDTH).alias("fields"))
    size = field("fields", 14)
    rows = split.where((F.size("fields") >= RECORD_WIDTH) & (size != "pos") & (field("fields", 1) != ""))
    stated = F.when(size.rlike(r"^[0-9]+\z"), size.try_cast("long"))
    return rows.groupBy(field("fields", 1).alias("race_id"), field("fields", 19).alias("horse")).agg(
        F.min("received_at").alias("first_at"), F.max(F.when(stated > 0, stated)).alias("expected")
    )


RACE_ARRIVALS_SCHEMA = columns("race_id STRING, horse STRING, first_at TIMESTAMP_NTZ, expected BIGINT")


def run_race_completeness(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Which races have all their runners in, and since when.

    A race is complete once as many different horses have arrived as its largest
    stated field size; NULL where no line states one.
    """
    keys = ["race_id", "horse"]
    _start(race_arrivals_stream(feed_stream(spark, source, max_files)), out, "update",
           keyed_table_writer(f"{out}/table", keys, RACE_ARRIVALS_SCHEMA))
    table = newest_rows(spark, f"{out}/table", keys, RACE_ARRIVALS_SCHEMA)
    races = table.groupBy("race_id").agg(
        F.max("expected").alias("expected"), F.count_if(F.col("horse") != "").alias("arrived")
    )
    arrivals = number_within(table.where("horse != ''").drop("expected"), "race_id", ["first_at", "horse"], "expected")
    completing = arrivals.select("race_id", "expected", F.col("first_at").cast("timestamp").alias("completed_at"))
    return races.join(completing, ["race_id", "expected"], "left").select(
        "race_id", "expected", "arrived", (F.col("arrived") >= F.col("expected")).alias("complete"), "completed_at"
    )


def results_upsert_stream(feed: DataFrame) -> DataFrame:
    """Latest accepted delivery per (race_id, horse): newest arrival, then id."""
    split = feed.withColumn("fields", leading_fields("line", RECORD_WIDTH))
    rows = split.select(
        "feed_id",
        "received_at",
        ingest_reason().alias("reason"),
        field("fields", 1).alias("race_id"),
        field("fields", 19).alias("horse"),
        field("fields", 15).alias("pos"),
    ).where(F.col("reason").isNull() & (F.col("race_id") != "") & (F.col("horse") != ""))
    latest = F.max(F.struct("received_at", "feed_id", F.when(F.col("pos") != "", F.col("pos")).alias("pos")))
    return rows.groupBy("race_id", "horse").agg(latest.alias("_latest")).select(
        "race_id", "horse", "_latest.feed_id", "_latest.received_at", "_latest.pos"
    )


RESULTS_UPSERT_SCHEMA = columns(
    "race_id STRING, horse STRING, feed_id BIGINT, received_at TIMESTAMP_NTZ, pos STRING"
)


def run_results_upsert(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Merge every batch into a table keyed by (race_id, horse)."""
    _start(results_upsert_stream(feed_stream(spark, source, max_files)), out, "update",
           keyed_table_writer(f"{out}/table", ["race_id", "horse"], RESULTS_UPSERT_SCHEMA))
    table = newest_rows(spark, f"{out}/table", ["race_id", "horse"], RESULTS_UPSERT_SCHEMA)
    return table.withColumn("received_at", F.col("received_at").cast("timestamp"))


# --- row by row -----------------------------------------------------------------------


def arrival_lag_stream(feed: DataFrame) -> DataFrame:
    """Days from race date (field 0) to arrival, for every line with a comma."""
    rows = feed.where(F.col("line").contains(","))
    race_date = valid_date(clean(F.get(split_fields("line"), F.lit(0))))
    return rows.select(
        "feed_id",
        race_date.alias("race_date"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        F.date_diff(F.to_date("received_at"), race_date).cast("int").alias("lag_days"),
    )


ARRIVAL_LAG_SCHEMA = columns(
    "feed_id BIGINT, race_date DATE, received_at TIMESTAMP, lag_days INT"
)


def run_arrival_lag(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    _start(arrival_lag_stream(feed_stream(spark, source, max_files)), out, "append")
    return read_appended(spark, f"{out}/table", ARRIVAL_LAG_SCHEMA)


def ingest_stream(feed: DataFrame) -> DataFrame:
    """Every delivery judged alone: ``reason`` (NULL when accepted) and its record."""
    split = feed.withColumn("fields", leading_fields("line", RECORD_WIDTH))
    return empty_as_null(
        split.select("feed_id", "received_at", ingest_reason().alias("reason"), *result_record())
    )


INGEST_SCHEMA = columns(
    "feed_id BIGINT, received_at TIMESTAMP, "
    + ", ".join(f"{c} STRING" for c in RESULT_FIELDS)
)
QUARANTINE_SCHEMA = columns("feed_id BIGINT, reason STRING")


def _ingest_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        accepted = batch.where(F.col("reason").isNull()).select(
            "feed_id", F.col("received_at").cast("timestamp").alias("received_at"), *RESULT_FIELDS
        )
        rejected = batch.where(F.col("reason").isNotNull()).select("feed_id", "reason")
        accepted.write.mode("overwrite").parquet(f"{out}/results/{BATCH_COLUMN}={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{out}/quarantine/{BATCH_COLUMN}={batch_id}")
        batch.unpersist()

    return write


def run_ingest(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Append accepted deliveries to ``<out>/results`` and rejects to ``<out>/quarantine``."""
    _start(ingest_stream(feed_stream(spark, source, max_files)), out, "append", _ingest_writer(out))
    return read_appended(spark, f"{out}/results", INGEST_SCHEMA).select(
        *[f.name for f in INGEST_SCHEMA.fields]
    )


# --- custom state -----------------------------------------------------------------------

FIRST_DELIVERY_SCHEMA = columns(
    "feed_id BIGINT, received_at TIMESTAMP_NTZ, source STRING, line STRING"
)


def dedup_lines_stream(feed: DataFrame) -> DataFrame:
    """Earliest delivery of every line touched by a batch, with batch stamps.

    The state keeps, per line text, the delivery with the smallest id and the
    time of the first batch that had the line (``first_seen``), whatever the
    order of ids over files. Every batch
    emits the lines it touched with ``last_seen`` set to its own batch time,
    so a line is new in the batch exactly when the two stamps agree. The
    batch time is recorded in the checkpoint, so a replayed batch gets the
    same stamps. All of it runs in the JVM state store.
    """
    stamped = feed.withColumn("_batch_time", F.current_timestamp())
    return stamped.groupBy("line").agg(
        F.min(F.struct("feed_id", "received_at", "source")).alias("_first"),
        F.min("_batch_time").alias("first_seen"),
        F.max("_batch_time").alias("last_seen"),
    ).select(
        "_first.feed_id", "_first.received_at", "_first.source", "line",
        (F.col("first_seen") == F.col("last_seen")).alias("is_new"),
    )


def _dedup_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("is_new").select(*FIRST_DELIVERY_SCHEMA.fieldNames())
        new.write.mode("overwrite").parquet(f"{out}/table/{BATCH_COLUMN}={batch_id}")

    return write


def run_dedup_lines(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Append first deliveries to ``<out>/table``, never the same line twice."""
    _start(dedup_lines_stream(feed_stream(spark, source, max_files)), out, "update", _dedup_writer(out))
    table = read_appended(spark, f"{out}/table", FIRST_DELIVERY_SCHEMA)
    return table.select(
        "feed_id", F.col("received_at").cast("timestamp").alias("received_at"), "source", "line"
    )


STREAK_STATUS_SCHEMA = columns("horse STRING, max_consecutive BIGINT, total_wins BIGINT")

# Win history buckets: a batch reads back only the buckets of the horses it touched.
HISTORY_BUCKETS = 64


def streak_watch_stream(feed: DataFrame) -> DataFrame:
    """Admitted winning deliveries with a horse: horse, race_date, win_order."""
    wins = _parsed(feed).where(
        F.col("for_partnerships") & (F.col("pos") == "1") & (F.col("horse") != "")
    )
    return wins.select("horse", "race_date", win_order().alias("win_order"))


def _streak_writer(out: str, min_streak: int):
    keep_status = keyed_table_writer(f"{out}/table", ["horse"], STREAK_STATUS_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.xxhash64("horse"), F.lit(HISTORY_BUCKETS)).alias("bucket")
        fresh = batch.select("horse", "race_date", "win_order", bucket)
        fresh.write.mode("overwrite").partitionBy("bucket").parquet(
            f"{out}/wins/{BATCH_COLUMN}={batch_id}"
        )
        # A batch without a win leaves no file to take the columns from.
        landed = spark.read.schema(fresh.schema).parquet(f"{out}/wins/{BATCH_COLUMN}={batch_id}")
        buckets = [r.bucket for r in landed.select("bucket").distinct().collect()]
        if not buckets:
            keep_status(spark.createDataFrame([], STREAK_STATUS_SCHEMA), batch_id)
            return
        touched = landed.select("horse").distinct()
        history = (
            spark.read.parquet(f"{out}/wins")
            .where((F.col(BATCH_COLUMN) <= batch_id) & F.col("bucket").isin(buckets))
            .join(touched, "horse", "left_semi")
        )
        status = longest_runs(history).select("horse", "max_consecutive", "total_wins")
        keep_status(status, batch_id)
        status = spark.read.schema(STREAK_STATUS_SCHEMA).parquet(f"{out}/table/{BATCH_COLUMN}={batch_id}")
        known = newest_rows(spark, f"{out}/table", ["horse"], STREAK_STATUS_SCHEMA, before=batch_id)
        before = known.select("horse", F.col("max_consecutive").alias("_before"))
        alerts = status.join(before, "horse", "left").where(
            (F.col("max_consecutive") >= min_streak)
            & (F.col("_before").isNull() | (F.col("_before") < min_streak))
        )
        alerts.drop("_before").write.mode("overwrite").parquet(
            f"{out}/alerts/{BATCH_COLUMN}={batch_id}"
        )

    return write


def run_streak_watch(
    spark: SparkSession, source: str, out: str, max_files: int | None = None, min_streak: int = 3
) -> DataFrame:
    """Keep every horse's run status current; alerts land in ``<out>/alerts``.

    Every batch appends its wins to a history table bucketed by horse, then
    recomputes the runs of the horses it touched from their whole history,
    so a late win can fall inside a run. Runs are computed by the segmented
    run operator in the JVM: a horse with a huge history is split over many
    tasks. Writes go to folders named by batch id, so a replayed batch
    replaces its own output; history reads stop at the batch's own id.
    """
    shared_folder(spark)
    _start(streak_watch_stream(feed_stream(spark, source, max_files)), out, "append",
           _streak_writer(out, min_streak))
    status = newest_rows(spark, f"{out}/table", ["horse"], STREAK_STATUS_SCHEMA)
    return status.where(F.col("max_consecutive") >= min_streak)


# --- event time -------------------------------------------------------------------------


def windowed_wins_stream(feed: DataFrame, lateness: str = "30 minutes") -> DataFrame:
    """Winning lines per hour of arrival, each hour closed once the watermark passes."""
    wins = _parsed(feed, "received_at").where(F.col("for_partnerships") & (F.col("pos") == "1"))
    stamped = wins.withColumn("received_at", F.col("received_at").cast("timestamp"))
    hourly = stamped.withWatermark("received_at", lateness).groupBy(
        F.window("received_at", "1 hour")
    ).agg(F.count(F.lit(1)).alias("wins"))
    return hourly.select(
        F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "wins"
    )


WINDOWED_WINS_SCHEMA = columns("hour_start TIMESTAMP, hour_end TIMESTAMP, wins BIGINT")


def run_windowed_wins(
    spark: SparkSession, source: str, out: str, max_files: int | None = None, lateness: str = "30 minutes"
) -> DataFrame:
    """Append each closed hour's count to ``<out>/table``; later stragglers are dropped."""
    _start(windowed_wins_stream(feed_stream(spark, source, max_files), lateness), out, "append")
    return read_appended(spark, f"{out}/table", WINDOWED_WINS_SCHEMA)
