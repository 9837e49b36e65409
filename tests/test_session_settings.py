"""Results do not depend on the session time zone or on ANSI mode.

Wall clocks are read in the offices' own zone and text is parsed with
``try_`` functions, so a job gives the same rows whatever the session says.
"""

import os
from collections import Counter

import pytest

from queuelens.plans import jobs

ZONE = "spark.sql.session.timeZone"
ANSI = "spark.sql.ansi.enabled"

SETTINGS = [
    {ZONE: "America/New_York"},
    {ZONE: "Asia/Kolkata"},
    {ZONE: "UTC", ANSI: "false"},
]

JOBS = [
    "enrich_snapshots_job",
    "late_snapshot_report",
    "dst_gap_snapshots",
    "snapshot_quality_report",
    "weekday_queue_length",
    "wait_time_by_slot",
    "feed_delivery_latency",
    "ingest_snapshot_feed",
    "ingest_snapshot_csv",
]


def _rows(spark, name, tables_dir):
    return Counter(tuple(r) for r in getattr(jobs, name)(spark, tables_dir).collect())


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_under_other_session_settings(spark, data_root, name):
    tables_dir = os.path.join(data_root, "odd")
    base = _rows(spark, name, tables_dir)
    before = {k: spark.conf.get(k) for k in (ZONE, ANSI)}
    try:
        for setting in SETTINGS:
            for k, v in setting.items():
                spark.conf.set(k, v)
            assert _rows(spark, name, tables_dir) == base, setting
            for k, v in before.items():
                spark.conf.set(k, v)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
