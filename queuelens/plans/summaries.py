"""Load and throughput: offices, services, queue-days and weekdays.

Every job takes enriched snapshots (:func:`queuelens.sources.snapshots.enrich_snapshots`)
and returns a lazy DataFrame.  All aggregates are built-in partial
aggregates, so a hot office or queue-day is combined map-side before any
shuffle.  Rankings are computed on the per-office aggregate, one row per
office, never on snapshot rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.cleaning import day_name, day_of_week
from queuelens.functions.stats import strict_mean, threshold_label
from queuelens.operators.filters import WINDOW_END, WINDOW_START, open_snapshots, snapshots_between

QUEUE_DAY_SUMMARY_KEY = ["office", "queue_name", "queue_id", "date"]


def snapshots_per_date(raw: DataFrame) -> DataFrame:
    """Collection coverage: rows per date text as stored, with no filter."""
    return raw.groupBy("date").agg(F.count(F.lit(1)).alias("n"))


def snapshot_preview(df: DataFrame, n: int = 6) -> DataFrame:
    """The first ``n`` snapshots by date, time, office, queue and storage instant."""
    order = [F.col(c).asc_nulls_last() for c in ("date", "time_s", "office", "queue_id", "fetched_at")]
    return df.orderBy(*order).limit(n)


def _ascending_rank(df: DataFrame, measure: str, name: str) -> DataFrame:
    # One row per office at this point; the rank needs a total order over offices.
    w = Window.orderBy(F.col(measure).asc_nulls_last(), F.col("office").asc_nulls_last())
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def office_daily_served(df: DataFrame) -> DataFrame:
    """Offices by the mean over dates of the day's highest ticket in any queue.

    The daily figure is the busiest queue's count, not the office total
    (see :func:`office_daily_total_served`).
    """
    daily = open_snapshots(df, "active").groupBy("office", "date").agg(F.max("served").alias("day_max"))
    per_office = daily.groupBy("office").agg(F.avg("day_max").alias("mean_daily_served"))
    return _ascending_rank(per_office, "mean_daily_served", "display_order")


def office_daily_queue_length(df: DataFrame) -> DataFrame:
    """Offices by the unweighted mean over dates of the daily mean queue length."""
    daily = open_snapshots(df, "active").groupBy("office", "date").agg(strict_mean("queue_length").alias("day_mean"))
    per_office = daily.groupBy("office").agg(strict_mean("day_mean").alias("mean_queue_length"))
    return _ascending_rank(per_office, "mean_queue_length", "display_order")


def weekday_queue_length(df: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Pooled mean queue length per working day over staffed snapshots in the window.

    Saturday and Sunday fall into one group with a null weekday.
    """
    rows = open_snapshots(snapshots_between(df, start, end), "staffed")
    return rows.groupBy("weekday_no", "weekday").agg(strict_mean("queue_length").alias("mean_queue_length"))


def queue_daily_served(df: DataFrame, label_above: float = 250) -> DataFrame:
    """Mean daily people served per office and exact service name, labelling busy services."""
    daily = (
        open_snapshots(df, "active")
        .groupBy("office", "queue_name", "date")
        .agg(F.max("served").alias("day_max"))
    )
    out = daily.groupBy("office", "queue_name").agg(F.avg("day_max").alias("mean_daily_served"))
    return out.withColumn(
        "label", F.when(F.col("mean_daily_served") > label_above, F.col("queue_name")).otherwise(F.lit(""))
    )


def queue_daily_length(df: DataFrame, label_above: float = 7) -> DataFrame:
    """Mean daily queue length per office and service on nonzero-counter snapshots."""
    daily = (
        open_snapshots(df, "nonzero")
        .groupBy("office", "queue_name", "date")
        .agg(strict_mean("queue_length").alias("day_mean"))
    )
    out = daily.groupBy("office", "queue_name").agg(strict_mean("day_mean").alias("mean_queue_length"))
    return out.withColumn("label", threshold_label(F.col("mean_queue_length"), F.col("queue_name"), label_above))


def _queue_day_aggregate(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*QUEUE_DAY_SUMMARY_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("served").alias("served"),
        strict_mean("queue_length").alias("mean_queue_length"),
    )


def queue_day_summary(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Per queue and date on active snapshots: rows, people served, mean queue length.

    Presented most congested first; pass ``ordered=False`` when the result
    feeds another aggregate and the global sort would be wasted.
    """
    out = _queue_day_aggregate(open_snapshots(df, "active"))
    return out.orderBy(F.col("mean_queue_length").desc_nulls_last()) if ordered else out


def window_queue_day_summary(df: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """As :func:`queue_day_summary` over the analysis window, closed snapshots counted."""
    out = _queue_day_aggregate(snapshots_between(df, start, end))
    return out.orderBy(F.col("mean_queue_length").desc_nulls_last())


def load_vs_throughput(summary: DataFrame, label_above: float = 50) -> DataFrame:
    """Queue-day summary rows with the congested queue-days labelled by service name."""
    return summary.withColumn(
        "label", threshold_label(F.col("mean_queue_length"), F.col("queue_name"), label_above)
    )


def office_weekday_served(df: DataFrame) -> DataFrame:
    """Mean daily highest ticket per office and working day, on active snapshots."""
    rows = open_snapshots(df, "active").filter(F.col("weekday_no").isNotNull())
    daily = rows.groupBy("office", "date", "weekday_no", "weekday").agg(F.max("served").alias("day_max"))
    return daily.groupBy("office", "weekday_no", "weekday").agg(
        F.count(F.lit(1)).alias("days"), F.avg("day_max").alias("mean_daily_served")
    )


def office_daily_total_served(summary: DataFrame) -> DataFrame:
    """True daily total per office: the sum over its queues of each queue's daily highest ticket."""
    return summary.groupBy("office", "date").agg(
        F.sum("served").alias("total_served"), F.count(F.lit(1)).alias("queues")
    )


def top_congested_queue_days(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` queue-days with the longest mean queue, ranked 1 to k."""
    order = [
        F.col("mean_queue_length").desc(),
        F.col("served").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in QUEUE_DAY_SUMMARY_KEY],
    ]
    top = summary.filter(F.col("mean_queue_length").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *QUEUE_DAY_SUMMARY_KEY, "n", "served", "mean_queue_length")


def weekday_hour_queue_length(df: DataFrame) -> DataFrame:
    """Mean queue length per office, working day and hour over staffed snapshots."""
    rows = open_snapshots(df, "staffed").filter(F.col("weekday_no").isNotNull() & F.col("time_s").isNotNull())
    rows = rows.withColumn("hour", F.floor(F.col("time_s") / 3600).cast("int"))
    return rows.groupBy("office", "weekday_no", "hour", "weekday").agg(
        F.count("queue_length").alias("n"), F.avg("queue_length").alias("mean_queue_length")
    ).select("office", "weekday_no", "hour", "weekday", "n", "mean_queue_length")


def hourly_staffing_gap(df: DataFrame) -> DataFrame:
    """Staffed counters against people waiting, per office, day of week and hour, over all dates.

    Over staffed snapshots: how many there were, their mean counters and
    mean queue length, and ``waiting_per_counter``, the people waiting summed
    over snapshots with a known length divided by the counters staffed in
    those same snapshots, so a busy poll weighs more than an idle one.  An
    hour where few counters serve long queues is where staffing lags demand.
    """
    rows = open_snapshots(df, "staffed").filter(F.col("date").isNotNull() & F.col("time_s").isNotNull())
    rows = rows.withColumns(
        {
            "day_no": day_of_week(F.col("date")),
            "day": day_name(F.col("date")),
            "hour": F.floor(F.col("time_s") / 3600).cast("int"),
        }
    )
    known = F.col("queue_length").isNotNull()
    out = rows.groupBy("office", "day_no", "day", "hour").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("open_counters").alias("mean_open_counters"),
        F.avg("queue_length").alias("mean_queue_length"),
        (F.sum("queue_length") / F.sum(F.when(known, F.col("open_counters")))).alias("waiting_per_counter"),
    )
    return out.select(
        "office", "day_no", "day", "hour", "snapshots", "mean_open_counters", "mean_queue_length", "waiting_per_counter"
    )


def daily_active_queues(df: DataFrame) -> DataFrame:
    """Queues each office ran each day, by the active test, the staffed test and at all."""
    rows = df.filter(F.col("queue_id").isNotNull())
    active = F.coalesce((F.col("open_counters") > 0) & (F.col("status") == 1), F.lit(False))
    staffed = F.coalesce(F.col("open_counters") > 0, F.lit(False))
    # Reduce to one row per office, date and queue first, so counting is a plain count.
    per_queue = rows.groupBy("office", "date", "queue_id").agg(
        F.max(active.cast("int")).alias("is_active"), F.max(staffed.cast("int")).alias("is_staffed")
    )
    return per_queue.groupBy("office", "date").agg(
        F.sum("is_active").cast("long").alias("active_queues"),
        F.sum("is_staffed").cast("long").alias("staffed_queues"),
        F.count(F.lit(1)).alias("all_queues"),
    )


def approx_queue_length_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of queue length per queue on active snapshots.

    ``percentile_approx`` merges fixed-size sketches, so a hot queue costs no
    more memory than any other; the rank error is at most ``n / accuracy``.
    """
    rows = open_snapshots(df, "active").filter(F.col("queue_length").isNotNull() & F.col("queue_id").isNotNull())
    out = rows.groupBy("office", "queue_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("queue_length", [0.5, 0.95], accuracy).alias("q"),
    )
    return out.select(
        "office", "queue_id", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95")
    )


def queue_day_opening_hours(df: DataFrame) -> DataFrame:
    """First and last active snapshot of each queue-day, and the span between them."""
    rows = open_snapshots(df, "active").filter(F.col("time_s").isNotNull())
    out = rows.groupBy("office", "queue_id", "date").agg(
        F.min("time_s").alias("first_time_s"),
        F.max("time_s").alias("last_time_s"),
        F.count(F.lit(1)).alias("active_rows"),
    )
    return out.select(
        "office", "queue_id", "date", "first_time_s", "last_time_s", "active_rows",
        (F.col("last_time_s") - F.col("first_time_s")).cast("int").alias("open_s"),
    )


def queue_day_service_rate(df: DataFrame) -> DataFrame:
    """People served per hour of opening in each queue-day: the throughput side of the wait estimate.

    Over active snapshots with a known time: the day's highest ticket served
    and the span from the first to the last of them.  The rate is null when
    the span is zero (a single active poll).
    """
    rows = open_snapshots(df, "active").filter(F.col("time_s").isNotNull())
    out = rows.groupBy("office", "queue_id", "date").agg(
        F.min("time_s").alias("first_time_s"),
        F.max("time_s").alias("last_time_s"),
        F.max("served").alias("served"),
    )
    open_hours = (F.col("last_time_s") - F.col("first_time_s")) / 3600.0
    return out.select(
        "office", "queue_id", "date", "first_time_s", "last_time_s", "served",
        open_hours.alias("open_hours"),
        F.when(open_hours > 0, F.col("served") / open_hours).alias("served_per_open_hour"),
    )


def queue_day_issued_vs_served(df: DataFrame) -> DataFrame:
    """Highest ticket issued against highest ticket served per queue-day, and the difference."""
    issued = F.col("served") + F.col("queue_length")
    out = df.groupBy("office", "queue_id", "date").agg(
        F.max(issued).alias("max_issued"), F.max("served").alias("max_served")
    )
    return out.withColumn("unserved", F.col("max_issued") - F.col("max_served"))
