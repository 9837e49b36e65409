"""Intraday views of queues and staffing against demand at one clock minute.

These are narrow filters and projections over enriched snapshots; none of
them shuffles except the totals, which aggregate partially before the
exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.operators.filters import (
    WINDOW_END,
    WINDOW_START,
    clock_seconds,
    open_snapshots,
    select_rows,
    snapshots_between,
)


def intraday_profile(
    df: DataFrame,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    office: str | None = None,
    queue_id: int | None = None,
) -> DataFrame:
    """People served and queue length by time of day, one series per date, in the window."""
    rows = open_snapshots(snapshots_between(df, start, end), "nonzero")
    rows = select_rows(rows, office=office, queue_id=queue_id)
    return rows.select("office", "queue_id", "queue_name", "date", "time_s", "served", "queue_length")


def office_at_time(df: DataFrame, at: str = "10:00", office: str | None = None) -> DataFrame:
    """Every snapshot at exactly one clock minute on all dates; padded and unpadded hours both match."""
    rows = df.filter(F.col("time_s") == clock_seconds(at))
    return select_rows(rows, office=office)


def staffing_vs_demand(df: DataFrame, at: str = "12:00") -> DataFrame:
    """Staffed counters (negated) and people waiting at one minute, two long rows per snapshot."""
    rows = open_snapshots(df, "staffed").filter(F.col("time_s") == clock_seconds(at))
    rows = rows.withColumn("open_counters", -F.col("open_counters"))
    ids = ["office", "queue_name", "queue_id", "queue_letter", "date", "time_s"]
    return rows.unpivot(ids, ["open_counters", "queue_length"], "measure", "value")


def staffing_vs_demand_totals(long: DataFrame, office: str | None = None) -> DataFrame:
    """Staffing against demand summed over all dates per office, service and measure."""
    rows = select_rows(long, office=office)
    return rows.groupBy("office", "queue_name", "measure").agg(F.sum("value").cast("long").alias("total"))


def snapshots_by_letter(
    df: DataFrame,
    letter: str = "A",
    office: str | None = None,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
) -> DataFrame:
    """All snapshots of one ticket letter inside the window, open or closed."""
    rows = snapshots_between(df, start, end).filter(F.col("queue_letter") == F.lit(letter))
    return select_rows(rows, office=office)
