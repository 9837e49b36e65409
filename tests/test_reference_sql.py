"""Every job with reference SQL gives the same rows as DuckDB on the small and the odd tables."""

import os

import pytest

from oracle_compare import compare
from queuelens.plans import jobs
from queuelens.plans.reference_sql import REFERENCE_SQL

STREAMED = {"live_queue_state", "stream_snapshot_feed", "stream_queue_day_summary", "stream_wait_time"}
JOBS = {name: getattr(jobs, f"{name}_job", None) or getattr(jobs, name) for name in REFERENCE_SQL if name not in STREAMED}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    ok, message = compare(JOBS[name](spark, tables_dir), tables_dir, REFERENCE_SQL[name])
    assert ok, message
