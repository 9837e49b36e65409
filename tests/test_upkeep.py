"""Stored tables after merges and refreshes hold what a full computation gives."""

import datetime as dt

import pytest

from oracle_compare import _norm
from queuelens.sources import  tables
from snapshot_rows import enriched, row

LATER = dt.datetime(2025, 3, 20, 12, 0)
CUTOFF = "2025-03-20 11:30:00"


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=str)


def _copy(rows, **changes):
    return [row(r[5], r[9], r[8], r[7], **changes) for r in rows]


def _source(spark, schema, **values):
    """One row of a source with the given values; other columns are null."""
    return spark.createDataFrame([tuple(values.get(name) for name in schema.fieldNames())], schema)


def test_new_table_is_written_without_staging(spark, scratch):
    import os

    from queuelens.sources.tables import upsert_partitions

    rows = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (2, "b", 1)], "k int, day string, v int")
    upsert_partitions(spark, rows, f"{scratch}/table", rows.schema, ["k", "day"], ["v"], "day", f"{scratch}/staging")
    assert sorted((r.k, r.v) for r in spark.read.parquet(f"{scratch}/table").collect()) == [(1, 2), (2, 1)]
    assert not os.path.exists(f"{scratch}/staging")
