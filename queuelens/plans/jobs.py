"""Runnable jobs: each reads the tables in one folder and returns its result.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``queue_snapshots.parquet``, ``snapshot_lines.parquet`` and
``snapshot_feed.parquet``.  Jobs whose result is a written table write it
under a fresh folder of the session's shared checkpoint folder and return
the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens.operators import filters
from queuelens.operators.numbering import number_snapshots as _number_snapshots
from queuelens.plans import episodes, forecasts, profiles, quality, summaries, tickets, waits
from queuelens.sources import csv_lines, feed, tables
from queuelens.sources.snapshots import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, enrich_snapshots, read_snapshots


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored snapshot table."""
    return read_snapshots(spark, f"{tables_dir}/queue_snapshots.parquet")


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored snapshot table, cleaned."""
    return enrich_snapshots(snapshots(spark, tables_dir))


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/snapshot_lines.parquet").select(
        *[F.col(f.name).cast(f.dataType) for f in csv_lines.LINE_SCHEMA.fields]
    )


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed.allow_repeated_keys(spark)
    return spark.read.parquet(f"{tables_dir}/snapshot_feed.parquet").select(
        *[F.col(f.name).cast(f.dataType) for f in feed.FEED_SCHEMA.fields]
    )


# Loading and cleaning.

def enrich_snapshots_job(spark, tables_dir):
    return enriched(spark, tables_dir)


def snapshots_per_date(spark, tables_dir):
    return summaries.snapshots_per_date(snapshots(spark, tables_dir))


def snapshot_preview(spark, tables_dir):
    return summaries.snapshot_preview(enriched(spark, tables_dir))


def open_snapshots(spark, tables_dir):
    return filters.open_snapshots(enriched(spark, tables_dir), "active")


def snapshots_between(spark, tables_dir):
    return filters.snapshots_between(enriched(spark, tables_dir))


def dedupe_snapshots(spark, tables_dir):
    return quality.dedupe_snapshots(snapshots(spark, tables_dir))


# Load and throughput.

def office_daily_served(spark, tables_dir):
    return summaries.office_daily_served(enriched(spark, tables_dir))


def office_daily_queue_length(spark, tables_dir):
    return summaries.office_daily_queue_length(enriched(spark, tables_dir))


def weekday_queue_length(spark, tables_dir):
    return summaries.weekday_queue_length(enriched(spark, tables_dir))


def queue_daily_served(spark, tables_dir):
    return summaries.queue_daily_served(enriched(spark, tables_dir))


def queue_daily_length(spark, tables_dir):
    return summaries.queue_daily_length(enriched(spark, tables_dir))


def queue_day_summary(spark, tables_dir):
    return summaries.queue_day_summary(enriched(spark, tables_dir))


def window_queue_day_summary(spark, tables_dir):
    return summaries.window_queue_day_summary(enriched(spark, tables_dir))


def load_vs_throughput(spark, tables_dir):
    return summaries.load_vs_throughput(summaries.queue_day_summary(enriched(spark, tables_dir), ordered=False))


def office_weekday_served(spark, tables_dir):
    return summaries.office_weekday_served(enriched(spark, tables_dir))


def office_daily_total_served(spark, tables_dir):
    summary = summaries.queue_day_summary(enriched(spark, tables_dir), ordered=False)
    return summaries.office_daily_total_served(summary)


def top_congested_queue_days(spark, tables_dir):
    summary = summaries.queue_day_summary(enriched(spark, tables_dir), ordered=False)
    return summaries.top_congested_queue_days(summary)


def weekday_hour_queue_length(spark, tables_dir):
    return summaries.weekday_hour_queue_length(enriched(spark, tables_dir))


def hourly_staffing_gap(spark, tables_dir):
    return summaries.hourly_staffing_gap(enriched(spark, tables_dir))


def daily_active_queues(spark, tables_dir):
    return summaries.daily_active_queues(enriched(spark, tables_dir))


def approx_queue_length_quantiles(spark, tables_dir):
    return summaries.approx_queue_length_quantiles(enriched(spark, tables_dir))


def queue_day_opening_hours(spark, tables_dir):
    return summaries.queue_day_opening_hours(enriched(spark, tables_dir))


def queue_day_service_rate(spark, tables_dir):
    return summaries.queue_day_service_rate(enriched(spark, tables_dir))


def queue_day_issued_vs_served(spark, tables_dir):
    return summaries.queue_day_issued_vs_served(enriched(spark, tables_dir))


# Intraday views.

def intraday_profile(spark, tables_dir):
    return profiles.intraday_profile(enriched(spark, tables_dir))


def office_at_time(spark, tables_dir):
    return profiles.office_at_time(enriched(spark, tables_dir))


def staffing_vs_demand(spark, tables_dir):
    return profiles.staffing_vs_demand(enriched(spark, tables_dir))


def staffing_vs_demand_totals(spark, tables_dir):
    return profiles.staffing_vs_demand_totals(profiles.staffing_vs_demand(enriched(spark, tables_dir)))


def snapshots_by_letter(spark, tables_dir):
    return profiles.snapshots_by_letter(enriched(spark, tables_dir))


# Wait estimate.

def number_snapshots(spark, tables_dir):
    return _number_snapshots(enriched(spark, tables_dir))


def queue_day_eligibility(spark, tables_dir):
    return waits.queue_day_eligibility(enriched(spark, tables_dir))


def verdict_counts(spark, tables_dir):
    return waits.verdict_counts(waits.queue_day_eligibility(enriched(spark, tables_dir)))


def service_slots(spark, tables_dir):
    return waits.service_slots(enriched(spark, tables_dir))


def match_slots(spark, tables_dir):
    return waits.match_slots(enriched(spark, tables_dir))


def wait_time_by_slot(spark, tables_dir):
    """The flagship estimate, written as a table partitioned by date and read back."""
    path = tables.run_dir(spark, "wait_time_by_slot")
    tables.write_partitioned(waits.wait_time_by_slot(enriched(spark, tables_dir)), path, "date", ["office", "queue_id"])
    return tables.read_table(spark, path, waits.WAIT_SCHEMA)


def wait_time_by_slot_letter(spark, tables_dir):
    return waits.wait_time_by_slot_letter(enriched(spark, tables_dir))


def wait_time_by_slot_file_order(spark, tables_dir):
    """The estimate with rows ordered by clock text, then by their position in the stored files."""
    raw = spark.read.parquet(f"{tables_dir}/queue_snapshots.parquet").select(
        *[F.col(f.name).cast(f.dataType) for f in SNAPSHOT_SCHEMA.fields],
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
    )
    return waits.wait_time_by_slot_file_order(enrich_snapshots(raw, keep=("file_path", "row_index")))


def wait_by_queue_length(spark, tables_dir):
    return waits.wait_by_queue_length(enriched(spark, tables_dir))


def queue_day_wait_summary(spark, tables_dir):
    return waits.queue_day_wait_summary(waits.wait_time_by_slot(enriched(spark, tables_dir)))


def wait_time_by_hour(spark, tables_dir):
    return waits.wait_time_by_hour(waits.wait_time_by_slot(enriched(spark, tables_dir)))


def wait_time_by_weekday(spark, tables_dir):
    return waits.wait_time_by_weekday(waits.wait_time_by_slot(enriched(spark, tables_dir)))


def office_wait_ranking(spark, tables_dir):
    return waits.office_wait_ranking(waits.wait_time_by_slot(enriched(spark, tables_dir)))


def approx_wait_quantiles(spark, tables_dir):
    return waits.approx_wait_quantiles(waits.wait_time_by_slot(enriched(spark, tables_dir)))


def end_of_day_backlog(spark, tables_dir):
    return waits.end_of_day_backlog(enriched(spark, tables_dir))


def arrivals_by_hour(spark, tables_dir):
    return waits.arrivals_by_hour(enriched(spark, tables_dir))


def served_per_counter_hour(spark, tables_dir):
    return waits.served_per_counter_hour(enriched(spark, tables_dir))


def counter_resets(spark, tables_dir):
    return waits.counter_resets(enriched(spark, tables_dir))


def snapshot_gaps(spark, tables_dir):
    return waits.snapshot_gaps(enriched(spark, tables_dir))


def poll_cadence_by_office(spark, tables_dir):
    return waits.poll_cadence_by_office(enriched(spark, tables_dir))


# Tickets followed from issue to call.

def ticket_wait_times(spark, tables_dir):
    return tickets.ticket_wait_times(enriched(spark, tables_dir))


def predict_wait_time(spark, tables_dir):
    """Waits predicted for the later days, by a model stored under the shared folder."""
    return tickets.predict_wait_time(enriched(spark, tables_dir), tables.run_dir(spark, "predict_wait_time"))


def forecast_visitors(spark, tables_dir):
    """Visitors forecast for the later days; the model and the coming week are stored under the shared folder."""
    return forecasts.forecast_visitors(enriched(spark, tables_dir), tables.run_dir(spark, "forecast_visitors"))


def recommend_visits(spark, tables_dir):
    return tickets.recommend_visits(enriched(spark, tables_dir))


REPAIRED_SCHEMA = T.StructType(
    [
        T.StructField("office", T.StringType()),
        T.StructField("queue_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("time_s", T.IntegerType()),
        T.StructField("people_served", T.DoubleType()),
        T.StructField("people_issued", T.DoubleType()),
    ]
)


def repair_ticket_counters(spark, tables_dir):
    """Corrected counters, written partitioned by date and read back."""
    path = tables.run_dir(spark, "repair_ticket_counters")
    repaired = tickets.repair_ticket_counters(enriched(spark, tables_dir))
    tables.write_partitioned(repaired, path, "date", ["office", "queue_id", "time_s"])
    return tables.read_table(spark, path, REPAIRED_SCHEMA)


# Over the day and over weeks.

def office_waiting_timeline(spark, tables_dir):
    return episodes.office_waiting_timeline(enriched(spark, tables_dir))


def congestion_episodes(spark, tables_dir):
    return episodes.congestion_episodes(enriched(spark, tables_dir))


def cluster_day_profiles(spark, tables_dir):
    return episodes.cluster_day_profiles(enriched(spark, tables_dir))


def queue_level_shifts(spark, tables_dir):
    return episodes.queue_level_shifts(enriched(spark, tables_dir))


# Data quality.

def snapshot_quality_report(spark, tables_dir):
    return quality.snapshot_quality_report(snapshots(spark, tables_dir))


def repeated_key_conflicts(spark, tables_dir):
    return quality.repeated_key_conflicts(snapshots(spark, tables_dir))


QUARANTINE_SCHEMA = T.StructType(SNAPSHOT_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def quarantine_bad_snapshots(spark, tables_dir):
    """Write clean and quarantined rows as two tables; return the quarantined rows."""
    base = tables.run_dir(spark, "quarantine_bad_snapshots")
    clean, bad = quality.split_bad_snapshots(snapshots(spark, tables_dir))
    clean.write.mode("overwrite").parquet(f"{base}/clean")
    bad.write.mode("overwrite").parquet(f"{base}/quarantined")
    return tables.read_table(spark, f"{base}/quarantined", QUARANTINE_SCHEMA)


def late_snapshot_report(spark, tables_dir):
    return quality.late_snapshot_report(enriched(spark, tables_dir))


def dst_gap_snapshots(spark, tables_dir):
    return quality.dst_gap_snapshots(enriched(spark, tables_dir))


def ticket_letter_mismatch(spark, tables_dir):
    return quality.ticket_letter_mismatch(snapshots(spark, tables_dir))


def shared_letter_conflicts(spark, tables_dir):
    return quality.shared_letter_conflicts(enriched(spark, tables_dir))


def queue_catalog(spark, tables_dir):
    return quality.queue_catalog(enriched(spark, tables_dir))


def queue_name_variants(spark, tables_dir):
    return quality.queue_name_variants(snapshots(spark, tables_dir))


def matching_services(spark, tables_dir):
    return quality.matching_services(snapshots(spark, tables_dir))


def compact_snapshot_partitions(spark, tables_dir):
    """Rewrite the snapshots partitioned by date text, sorted by office, queue and time; read back."""
    path = tables.run_dir(spark, "compact_snapshot_partitions")
    tables.write_partitioned(snapshots(spark, tables_dir), path, "date", ["office", "queue_id", "time"], ranged=True)
    return tables.read_table(spark, path, SNAPSHOT_SCHEMA)


# Other sources.

def ingest_snapshot_csv(spark, tables_dir):
    """Typed rows of the CSV exports, written partitioned by date with a field-count report; read back."""
    base = tables.run_dir(spark, "ingest_snapshot_csv")
    src = lines(spark, tables_dir)
    tables.write_partitioned(csv_lines.ingest_snapshot_csv(src), f"{base}/rows", "date", ["file_name", "line_no"])
    csv_lines.field_count_mismatches(src).write.mode("overwrite").parquet(f"{base}/field_counts")
    return tables.read_table(spark, f"{base}/rows", csv_lines.INGESTED_SCHEMA)


def csv_file_manifest(spark, tables_dir):
    return csv_lines.csv_file_manifest(lines(spark, tables_dir))


def export_snapshot_csv(spark, tables_dir):
    """Write the snapshots as daily CSV files and return them read back under the ingest rules."""
    path = tables.run_dir(spark, "export_snapshot_csv")
    csv_lines.export_snapshot_csv(snapshots(spark, tables_dir), path)
    back = csv_lines.read_exported_csv(spark, path)
    return back.select(*[c for c in SNAPSHOT_COLUMNS if c != "fetched_at"])


def ingest_snapshot_feed(spark, tables_dir):
    """Typed rows of the JSON feed written partitioned by date, invalid payloads quarantined; read back."""
    base = tables.run_dir(spark, "ingest_snapshot_feed")
    src = deliveries(spark, tables_dir)
    tables.write_partitioned(feed.ingest_snapshot_feed(src), f"{base}/rows", "date", ["office", "queue_id", "time"])
    feed.feed_parse_errors(src).write.mode("overwrite").parquet(f"{base}/quarantine")
    return tables.read_table(spark, f"{base}/rows", feed.FEED_ROW_SCHEMA)


def feed_parse_errors(spark, tables_dir):
    return feed.feed_parse_errors(deliveries(spark, tables_dir))


def feed_delivery_latency(spark, tables_dir):
    return feed.feed_delivery_latency(deliveries(spark, tables_dir))


def build_snapshot_table(spark, tables_dir):
    """Merge stored snapshots, CSV exports and the JSON feed into one table."""
    from queuelens.plans import maintenance

    base = tables.run_dir(spark, "build_snapshot_table")
    csv_rows = csv_lines.ingest_snapshot_csv(lines(spark, tables_dir))
    feed_rows = feed.ingest_snapshot_feed(deliveries(spark, tables_dir))
    maintenance.build_snapshot_table(
        spark, snapshots(spark, tables_dir), csv_rows, feed_rows, f"{base}/table", f"{base}/staging"
    )
    return maintenance.read_merged_table(spark, f"{base}/table")


def office_day_report(spark, tables_dir):
    """The nightly report over all three sources, merged afresh."""
    from queuelens.plans import maintenance

    return maintenance.office_day_report(build_snapshot_table(spark, tables_dir), tables.run_dir(spark, "office_day_report"))
