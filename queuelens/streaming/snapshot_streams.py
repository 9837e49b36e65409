"""Structured Streaming jobs that keep snapshot tables current as files arrive.

Every job reads a folder of Parquet files as a stream and handles each
micro-batch in ``foreachBatch`` with writes that are idempotent per batch:
raw rows land in partitions named after the batch id, and result tables are
upserted or have whole groups replaced.  A batch replayed after a failure
rewrites the same partitions with the same content, so together with the
checkpointed source offsets the final tables are exactly-once.  No
watermark drops late rows: a row that arrives days after its date simply
touches that date's partitions again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens.operators.filters import open_snapshots
from queuelens.plans import summaries, waits
from queuelens.plans.waits import WAIT_SCHEMA
from queuelens.sources import feed, tables
from queuelens.sources.snapshots import QUEUE_DAY, SNAPSHOT_SCHEMA, enrich_snapshots

#: Buckets of the queue state table; a batch rewrites only the buckets it touches.
STATE_BUCKETS = 64


def _run(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    files_per_batch: int,
) -> None:
    """Run a file-source stream over everything available now, one ``handle`` call per batch."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# JSON feed into the snapshot table.

def stream_snapshot_feed(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Ingest JSON deliveries continuously into a date-partitioned snapshot table.

    Each batch's usable payloads become typed rows, reduced to the latest
    delivery per (office, queue, date, time) and upserted by that key, so a
    redelivery never adds a second row and a late delivery still wins when it
    is the latest received.  Invalid payloads go to the quarantine folder
    under the batch id.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        feed.allow_repeated_keys(batch.sparkSession)  # a stream works in a session of its own
        rows = feed.latest_per_key(feed.feed_rows(batch))
        tables.upsert_partitions(
            spark, rows, table_path, feed.FEED_ROW_SCHEMA, feed.FEED_KEY,
            ["received_at", "delivery_id"], "date", f"{checkpoint}/staging/{batch_id}",
        )
        errors = feed.feed_parse_errors(batch).withColumn("batch_id", F.lit(batch_id))
        errors.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            quarantine_path
        )

    _run(spark, source_dir, feed.FEED_SCHEMA, f"{checkpoint}/source", handle, files_per_batch)


def read_feed_table(spark: SparkSession, table_path: str) -> DataFrame:
    return tables.read_table(spark, table_path, feed.FEED_ROW_SCHEMA)


# Latest state of every queue.

STATE_SCHEMA = T.StructType(
    [
        T.StructField("office", T.StringType()),
        T.StructField("queue_id", T.LongType()),
        T.StructField("queue_name", T.StringType()),
        T.StructField("local_ts", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("open_counters", T.IntegerType()),
        T.StructField("queue_length", T.IntegerType()),
        T.StructField("served", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def live_queue_state(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, files_per_batch: int = 1):
    """Maintain one row per (office, queue): its newest snapshot by wall clock.

    The newest is the greatest local time, then the latest stored, then the
    longest queue; a late row with an older wall time never replaces a newer
    one, because the same order decides within a batch and against the table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = enrich_snapshots(batch).filter(F.col("queue_id").isNotNull() & F.col("local_ts").isNotNull())
        rows = rows.select(
            *[f.name for f in STATE_SCHEMA.fields if f.name != "bucket"],
            F.pmod(F.xxhash64("office", "queue_id"), F.lit(STATE_BUCKETS)).cast("int").alias("bucket"),
        )
        tables.upsert_partitions(
            spark, rows, table_path, STATE_SCHEMA, ["queue_id", "office"],
            ["local_ts", "fetched_at", "queue_length"], "bucket", f"{checkpoint}/staging/{batch_id}",
        )

    _run(spark, source_dir, SNAPSHOT_SCHEMA, f"{checkpoint}/source", handle, files_per_batch)


def read_state_table(spark: SparkSession, table_path: str) -> DataFrame:
    return tables.read_table(spark, table_path, STATE_SCHEMA).drop("bucket")


# Queue-day results replaced for the queue-days a batch touches.

RAW_SCHEMA = T.StructType(SNAPSHOT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def _append_raw(batch: DataFrame, batch_id: int, raw_path: str) -> None:
    """Keep the batch's rows, by date text and batch id; a replay overwrites the same partitions."""
    rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch_id").parquet(
        raw_path
    )


def _is_touched_day(day: Column, touched: DataFrame) -> Column:
    """Whether ``day`` is a date of the touched queue-days, null included.

    The distinct dates of one batch are few; listing them lets Spark prune date partitions.
    """
    days = [r[0] for r in touched.select("date").distinct().collect()]
    wanted = day.isin([d for d in days if d is not None])
    return wanted | day.isNull() if None in days else wanted


def _touched_rows(spark: SparkSession, batch: DataFrame, raw_path: str) -> tuple[DataFrame, DataFrame]:
    """(queue-days the batch touches, every stored row of those queue-days, cleaned)."""
    touched = enrich_snapshots(batch).select(*QUEUE_DAY).distinct()
    raw = spark.read.schema(RAW_SCHEMA).parquet(raw_path).select(*[f.name for f in SNAPSHOT_SCHEMA.fields])
    parsed = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date("date", "yyyy-M-d"))
    rows = enrich_snapshots(raw.filter(_is_touched_day(parsed, touched)))
    cond = [rows[k].eqNullSafe(touched[k]) for k in QUEUE_DAY]
    return touched, rows.join(touched, cond, "left_semi")


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("office", T.StringType()),
        T.StructField("queue_name", T.StringType()),
        T.StructField("queue_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("served", T.DoubleType()),
        T.StructField("mean_queue_length", T.DoubleType()),
    ]
)


PART_SCHEMA = T.StructType(
    [
        T.StructField("office", T.StringType()),
        T.StructField("queue_name", T.StringType()),
        T.StructField("queue_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("known", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("served", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def stream_queue_day_summary(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Keep the per-queue-day summary current from one small part per queue-day and batch.

    A part holds the batch's row count, its known queue lengths with their
    sum, and its highest ticket, so no snapshot is read twice.  A replayed
    batch overwrites its own parts.
    """
    parts_path = f"{checkpoint}/parts"
    key = summaries.QUEUE_DAY_SUMMARY_KEY

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = open_snapshots(enrich_snapshots(batch), "active").groupBy(*key).agg(
            F.count(F.lit(1)).alias("n"),
            F.count("queue_length").alias("known"),
            F.sum("queue_length").alias("total"),
            F.max("served").alias("served"),
        )
        part = part.withColumn("batch_id", F.lit(batch_id).cast("long"))
        part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch_id").parquet(
            parts_path
        )
        parts = spark.read.schema(PART_SCHEMA).parquet(parts_path)
        touched = parts.filter(F.col("batch_id") == batch_id).select(*QUEUE_DAY).distinct()
        rows = parts.filter(_is_touched_day(F.col("date"), touched)).alias("p")
        cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"t.{k}")) for k in QUEUE_DAY]
        summary = rows.join(touched.alias("t"), cond, "left_semi").groupBy(*key).agg(
            F.sum("n").alias("n"),
            F.max("served").alias("served"),
            F.when(F.sum("known") == F.sum("n"), F.sum("total") / F.sum("n")).alias("mean_queue_length"),
        )
        tables.replace_partitions(
            spark, summary, table_path, SUMMARY_SCHEMA, QUEUE_DAY, touched, "date", f"{checkpoint}/staging/{batch_id}"
        )

    _run(spark, source_dir, SNAPSHOT_SCHEMA, f"{checkpoint}/source", handle, files_per_batch)


def stream_wait_time(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, files_per_batch: int = 1):
    """Keep wait estimates current; every queue-day a batch touches is re-estimated in full and replaced."""
    raw_path = f"{checkpoint}/raw"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_raw(batch, batch_id, raw_path)
        touched, rows = _touched_rows(spark, batch, raw_path)
        tables.replace_partitions(
            spark, waits.wait_time_by_slot(rows), table_path, WAIT_SCHEMA, QUEUE_DAY, touched, "date",
            f"{checkpoint}/staging/{batch_id}",
        )

    _run(spark, source_dir, SNAPSHOT_SCHEMA, f"{checkpoint}/source", handle, files_per_batch)


def read_queue_day_table(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    return tables.read_live(spark, table_path, schema)
