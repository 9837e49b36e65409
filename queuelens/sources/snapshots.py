"""The snapshot table: its stored schema, its reader and the cleaning step.

One row is one queue of one office at one local wall-clock minute, as a
poller read it off the office's queue board.  Tickets restart daily and are
called in order, so the number on the last ticket called counts people served
so far that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens.functions.cleaning import (
    OFFICE_TZ,
    instant_in_zone,
    local_timestamp,
    parse_local_date,
    parse_time_of_day,
    served_from_ticket,
    weekday_name,
    weekday_number,
)

#: Columns of the snapshot table as the poller stores it.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("office", T.StringType()),
        T.StructField("queue_name", T.StringType()),
        T.StructField("queue_id", T.LongType()),
        T.StructField("queue_letter", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("open_counters", T.IntegerType()),
        T.StructField("queue_length", T.IntegerType()),
        T.StructField("current_ticket", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

#: The ten columns every snapshot source shares (no storage instant).
SOURCE_COLUMNS = SNAPSHOT_COLUMNS[:-1]

#: Natural key of a snapshot; not enforced by any source.
NATURAL_KEY = ["office", "queue_id", "date", "time"]

#: The natural key in the order rows are sorted by to group them: what tells most rows apart, and compares fastest, first.
SORTED_KEY = ["queue_id", "time", "date", "office"]

#: A queue-day: one queue of one office on one local date.
QUEUE_DAY = ["office", "queue_id", "date"]

#: Columns added by :func:`enrich_snapshots`.
ENRICHED_COLUMNS = SNAPSHOT_COLUMNS + ["local_ts", "ts", "time_s", "served", "weekday", "weekday_no"]


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored snapshot table (Parquet) with its declared column types."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SNAPSHOT_SCHEMA.fields])


def enrich_snapshots(raw: DataFrame, tz: str = OFFICE_TZ, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean the snapshot table in one projection and keep every row.

    ``date`` becomes a date (null unless a real ``yyyy-M-d`` day), and the
    row gains ``time_s`` (seconds since local midnight), ``local_ts`` (wall
    clock), ``ts`` (the instant, read in ``tz``), ``served`` (people served,
    from the ticket) and the working-day name and number.
    """
    date = parse_local_date(F.col("date"))
    time_s = parse_time_of_day(F.col("time"))
    out = raw.select(
        *[c for c in SNAPSHOT_COLUMNS if c != "date"],
        *keep,
        date.alias("date"),
        time_s.alias("time_s"),
    ).withColumn("local_ts", local_timestamp(F.col("date"), F.col("time_s")))
    out = out.withColumns(
        {
            "ts": instant_in_zone(F.col("date"), F.col("time_s"), tz),
            "served": served_from_ticket(F.col("current_ticket")),
            "weekday": weekday_name(F.col("date")),
            "weekday_no": weekday_number(F.col("date")),
        }
    )
    return out.select(*ENRICHED_COLUMNS, *keep)
