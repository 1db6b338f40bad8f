"""Feed analyses: several batches and a stop and restart give the batch answer."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.plans import reference_sql
from paddock.streaming import feed
from paddock.streaming.tables import columns, keyed_table_writer, newest_rows
from tests.helpers import rows_of

RUNS = {
    "feed_partnership_wins": feed.run_partnership_wins,
    "feed_wins_by_age": feed.run_wins_by_age,
    "feed_dedup_lines": feed.run_dedup_lines,
    "feed_ingest_named": feed.run_ingest,
    "feed_results_upsert": feed.run_results_upsert,
    "feed_streak_watch": feed.run_streak_watch,
    "feed_top_earning_horses": feed.run_top_earning_horses,
    "feed_arrival_lag": feed.run_arrival_lag,
    "feed_wins_per_race_day": feed.run_wins_per_race_day,
    "feed_late_results_report": feed.run_late_results,
    "feed_race_completeness": feed.run_race_completeness,
}
PARTS = 4


@pytest.fixture(scope="module")
def feed_table(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "result_feed.parquet"))


@pytest.fixture(scope="module")
def duck(data_dir):
    import duckdb

    con = duckdb.connect()
    path = os.path.join(data_dir, "sf0.01", "result_feed.parquet")
    con.execute(f"CREATE VIEW result_feed AS SELECT * FROM read_parquet('{path}')")
    return con


def _land(feed_table, folder, first, last):
    """Write feed parts [first, last) as files, oldest first, in feed_id order."""
    tiles = feed_table.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("feed_id")))
    for part in range(first, last):
        rows = tiles.where(F.col("_part") == part + 1).drop("_part")
        rows.coalesce(1).write.parquet(f"{folder}/part={part:02d}")


@pytest.mark.parametrize("name", sorted(RUNS))
def test_restart_matches_batch(spark, feed_table, duck, scratch, name):
    source, out = f"{scratch}/landing", f"{scratch}/out"
    _land(feed_table, source, 0, 2)
    RUNS[name](spark, source, out, max_files=1)
    _land(feed_table, source, 2, PARTS)
    got = RUNS[name](spark, source, out, max_files=1)
    want = duck.execute(reference_sql.BY_NAME[name]).fetchall()
    assert rows_of(got.collect()) == rows_of(want)


def test_snapshots_keep_totals_and_shorten_reads(spark, scratch):
    # Invented totals: batch n sets the keys a and k<n> to n; batch 3 runs twice.
    schema = columns("key STRING, total BIGINT")
    write = keyed_table_writer(f"{scratch}/table", ["key"], schema, snapshot_every=2)
    for n in [0, 1, 2, 3, 3, 4]:
        write(spark.createDataFrame([("a", n), (f"k{n}", n)], schema), n)
    got = newest_rows(spark, f"{scratch}/table", ["key"], schema)
    assert rows_of(got.collect()) == [("a", 4)] + [(f"k{n}", n) for n in range(5)]
    folders = {os.path.relpath(os.path.dirname(f), f"file://{scratch}") for f in got.inputFiles()}
    assert folders == {"table_snapshots/batch_id=3", "table/batch_id=4"}


def test_dedup_never_writes_a_line_twice(spark, feed_table, scratch):
    source, out = f"{scratch}/landing", f"{scratch}/out"
    _land(feed_table, source, 0, PARTS)
    feed.run_dedup_lines(spark, source, out, max_files=1)
    table = spark.read.parquet(f"{out}/table")
    assert table.count() == table.select("line").distinct().count()


def test_streak_alerts_once(spark, feed_table, scratch):
    source, out = f"{scratch}/landing", f"{scratch}/out"
    _land(feed_table, source, 0, PARTS)
    status = feed.run_streak_watch(spark, source, out, max_files=1)
    alerts = spark.read.parquet(f"{out}/alerts")
    assert alerts.count() == alerts.select("horse").distinct().count()
    assert {r.horse for r in alerts.collect()} == {r.horse for r in status.collect()}


def test_windowed_wins_close_hours(spark, feed_table, scratch):
    source, out = f"{scratch}/landing", f"{scratch}/out"
    _land(feed_table, source, 0, PARTS)
    hours = feed.run_windowed_wins(spark, source, out, max_files=1).collect()
    assert hours
    assert all(r.wins >= 1 and (r.hour_end - r.hour_start).total_seconds() == 3600 for r in hours)



@pytest.mark.parametrize(
    "name",
    ["feed_partnership_wins", "feed_dedup_lines", "feed_streak_watch", "feed_ingest_named", "feed_top_earning_horses"],
)
def test_replayed_batch_counts_once(spark, feed_table, duck, scratch, name):
    """A crash after a batch wrote its output but before it committed makes
    the restarted query run that batch again; the output must not change."""
    source, out = f"{scratch}/landing", f"{scratch}/out"
    _land(feed_table, source, 0, PARTS)
    RUNS[name](spark, source, out, max_files=1)
    commits = f"{out}/_checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    got = RUNS[name](spark, source, out, max_files=1)
    assert last in {int(n) for n in os.listdir(commits) if n.isdigit()}
    want = duck.execute(reference_sql.BY_NAME[name]).fetchall()
    assert rows_of(got.collect()) == rows_of(want)


def test_streak_watch_takes_batches_without_wins(spark, scratch):
    # Invented deliveries: the first and the third file hold no win.
    from tests.helpers import raw_line

    source, out = f"{scratch}/feed", f"{scratch}/out"
    for i, pos in enumerate(["2", "1", "3", "1"]):
        line = raw_line({"race_date": f"2020-01-0{i + 1}", "pos": pos, "horse": "Ada", "jockey": "Jo"})
        row = spark.range(1).selectExpr(
            f"{i}L AS feed_id", "TIMESTAMP_NTZ'2020-01-05 00:00:00' AS received_at", "'push-api' AS source",
            f"'{line}' AS line",
        )
        row.coalesce(1).write.mode("append").parquet(source)
        status = feed.run_streak_watch(spark, source, out, min_streak=1)  # each call is a restart
        assert status.count() == (0 if i == 0 else 1)
    assert status.first()["max_consecutive"] == 2
