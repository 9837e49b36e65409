"""Row filters shared by the analyses: the three open tests, the analysis window, selectors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Default analysis window of the weekly views: both local midnights excluded.
WINDOW_START = "2025-03-11"
WINDOW_END = "2025-03-24"


def open_test(rule: str = "active") -> Column:
    """One of the three tests for an open queue; a null in a tested column fails it.

    ``active``: counters staffed and status 1.  ``staffed``: counters staffed.
    ``nonzero``: counters not 0, so a stored -1 passes.
    """
    counters = F.col("open_counters")
    if rule == "active":
        return (counters > 0) & (F.col("status") == 1)
    if rule == "staffed":
        return counters > 0
    if rule == "nonzero":
        return counters != 0
    raise ValueError(f"unknown open rule {rule!r}; use active, staffed or nonzero")


def open_snapshots(df: DataFrame, rule: str = "active") -> DataFrame:
    """Enriched snapshots that pass one open test, repeats kept."""
    return df.filter(F.coalesce(open_test(rule), F.lit(False)))


def _midnight(day: str | dt.date) -> Column:
    return F.lit(str(day)).cast("date").cast("timestamp_ntz")


def snapshots_between(df: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Snapshots strictly between two local midnights.

    The bound on ``date`` repeats the timestamp bound so that a table
    partitioned or sorted by date can skip files.
    """
    start_d = F.lit(str(start)).cast("date")
    end_d = F.lit(str(end)).cast("date")
    return df.filter(
        (F.col("local_ts") > _midnight(start))
        & (F.col("local_ts") < _midnight(end))
        & (F.col("date") >= start_d)
        & (F.col("date") <= end_d)
    )


def select_rows(df: DataFrame, **selectors) -> DataFrame:
    """Keep rows equal to every selector that is not None (exact match, null never matches)."""
    for name, value in selectors.items():
        if value is None:
            continue
        if name == "date":
            df = df.filter(F.col("date") == F.lit(str(value)).cast("date"))
        else:
            df = df.filter(F.col(name) == F.lit(value))
    return df


def clock_seconds(at: str) -> int:
    """``HH:MM`` to seconds since midnight."""
    hours, minutes = at.split(":")
    return int(hours) * 3600 + int(minutes) * 60
