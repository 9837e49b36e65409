"""Stream jobs stopped halfway and restarted end with the batch result."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle_compare import _norm, compare
from queuelens.plans import jobs, summaries, waits
from queuelens.plans.reference_sql import REFERENCE_SQL
from queuelens.streaming import snapshot_streams as S
from snapshot_rows import G1, enriched, frame, row


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=str)


def _land(df, order_col, landing, parts):
    ordered = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(order_col)))
    for k in range(1, parts + 1):
        ordered.filter(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(landing)


def test_summary_stream_takes_late_rows(spark, data_root, scratch):
    raw = jobs.snapshots(spark, os.path.join(data_root, "sf0.001"))
    _land(raw, "fetched_at", f"{scratch}/landing", 4)
    S.stream_queue_day_summary(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/ck", 2)
    got = S.read_queue_day_table(spark, f"{scratch}/t", S.SUMMARY_SCHEMA)
    want = summaries.queue_day_summary(jobs.enriched(spark, os.path.join(data_root, "sf0.001")), ordered=False)
    assert _rows(got) == _rows(want)


def test_summary_stream_combines_batches_of_one_queue_day(spark, scratch):
    other = [row("08:00", "A001", 3, 1, queue_id=2), row("08:10", "A002", None, 1, queue_id=2)]
    undated = [row("08:00", "A004", 1, 1, date="2025-04-31"), row("08:10", "A006", 2, 1, date="2025-04-31")]
    closed = [row("10:00", "A020", 9, 0, status=0)]
    for rows in (G1[::2] + other[:1] + undated[:1], closed, G1[1::2] + other[1:] + undated[1:]):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        S.stream_queue_day_summary(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/ck")
    want = summaries.queue_day_summary(enriched(spark, G1 + other + undated + closed), ordered=False)
    assert _rows(S.read_queue_day_table(spark, f"{scratch}/t", S.SUMMARY_SCHEMA)) == _rows(want)


def test_wait_stream_takes_late_rows_after_a_restart(spark, scratch):
    next_day = [row(r[5], r[9], r[8], r[7], date="2025-03-14") for r in G1]
    for rows in (G1[:2] + G1[3:], next_day, G1[2:3]):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        S.stream_wait_time(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/ck")
    got = _rows(S.read_queue_day_table(spark, f"{scratch}/t", S.WAIT_SCHEMA))
    assert got and got == _rows(waits.wait_time_by_slot(enriched(spark, G1 + next_day)))


def test_live_state_keeps_the_newest_snapshot(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    raw = jobs.snapshots(spark, folder)
    for rows in (raw.filter("queue_length % 2 = 0"), raw.filter("not coalesce(queue_length % 2 = 0, false)")):
        _land(rows, "fetched_at", f"{scratch}/landing", 2)
        S.live_queue_state(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/ck", 1)
    ok, message = compare(S.read_state_table(spark, f"{scratch}/t"), folder, REFERENCE_SQL["live_queue_state"])
    assert ok, message


def test_queue_state_is_grouped_by_number_before_office(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    rows = [row("08:00", "A001", 1, 1, queue_id=n, office="ab"[n % 2]) for n in range(300)]
    frame(spark, rows).coalesce(1).write.parquet(f"{scratch}/landing")
    S.live_queue_state(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/ck", 1)
    files = [pq.ParquetFile(name).read(["queue_id"])["queue_id"].to_pylist() for name in glob.glob(f"{scratch}/t/*/*.parquet")]
    assert sum(map(len, files)) == 300
    assert all(numbers == sorted(numbers) for numbers in files)
