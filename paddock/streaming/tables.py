"""Streaming sources and sinks for the result feed.

Running totals are kept in a *keyed table*: every micro-batch writes the rows
its stateful aggregation updated into ``<table>/batch_id=<n>``, replacing that
folder when a failed batch is retried, so each batch lands exactly once. A
read takes, per key, the row of the newest batch. Writes cost only the keys a
batch touched. Now and then a batch also writes a snapshot of the whole table;
reads start from the newest snapshot, so they do not slow down with every batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from paddock.sources.storage import child_names, is_file, path_exists

_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def columns(spec: str) -> StructType:
    """A schema from ``"name TYPE, name TYPE"`` text, without a running session."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind.upper()], True))
    return StructType(fields)


# The live feed's columns: delivery id, arrival time (no zone), channel, raw line.
FEED_SCHEMA = columns("feed_id BIGINT, received_at TIMESTAMP_NTZ, source STRING, line STRING")

BATCH_COLUMN = "batch_id"

# A keyed table is summed up once in so many batches.
SNAPSHOT_EVERY = 20


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder, or a pattern naming one file."""
    if is_file(spark, path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def feed_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    schema: StructType = FEED_SCHEMA,
) -> DataFrame:
    """The feed (feed_id, received_at, source, line) as a stream of Parquet files.

    Files are taken oldest first; ``max_files_per_trigger`` caps a batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches that have a folder under ``path``, oldest first."""
    prefix = f"{BATCH_COLUMN}="
    return sorted(int(n.removeprefix(prefix)) for n in child_names(spark, path) if n.startswith(prefix))


def keyed_table_writer(
    path: str, keys: Sequence[str], schema: StructType, snapshot_every: int = SNAPSHOT_EVERY
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's updated rows.

    Every ``snapshot_every`` batches it also writes the newest row of every key to
    ``<path>_snapshots``, made from the snapshot before and the batches since.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            rows = newest_rows(batch.sparkSession, path, keys, schema, before=batch_id, and_batch=True)
            rows.write.mode("overwrite").parquet(f"{path}_snapshots/{BATCH_COLUMN}={batch_id}")

    return write


def newest_rows(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    schema: StructType,
    before: int | None = None,
    and_batch: bool = False,
) -> DataFrame:
    """The newest row of every key, from the last snapshot and the batches after it.

    With ``before``, only snapshots and batches older than that batch count, and
    with ``and_batch`` its own rows, too. A batch that runs again thus finds what
    it found the first time.
    """
    snapshots = [n for n in batch_ids(spark, f"{path}_snapshots") if before is None or n < before]
    since = snapshots[-1] if snapshots else -1
    later = [
        n for n in batch_ids(spark, path)
        if n > since and (before is None or n < before or (and_batch and n == before))
    ]
    stamped = StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    rows = spark.createDataFrame([], stamped)
    for root, ids in ((f"{path}_snapshots", snapshots[-1:]), (path, later)):
        if ids:
            reader = spark.read.schema(stamped).option("basePath", root)
            rows = rows.unionByName(reader.parquet(*[f"{root}/{BATCH_COLUMN}={n}" for n in ids]))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values]).select(schema.names)


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows an append-mode file sink committed; empty before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_until_caught_up(writer) -> None:
    """Process everything available now, then stop (resumable from checkpoint)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
