"""Builders of small made-up snapshot tables for tests."""

import datetime as dt

from queuelens.sources.snapshots import SNAPSHOT_SCHEMA, enrich_snapshots

FETCHED = dt.datetime(2025, 3, 13, 12, 0)


def row(time, ticket, queue_length, open_counters, *, date="2025-03-13", office="o", queue_id=1, letter="A",
        status=1, name="n", fetched=FETCHED):
    return (office, name, queue_id, letter, date, time, status, open_counters, queue_length, ticket, fetched)


def frame(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def enriched(spark, rows):
    return enrich_snapshots(frame(spark, rows))


# A worked queue-day: staffed polls with an idle slot, uneven widths and a closed last poll.
G1 = [
    row("08:00", "A000", 0, 1),
    row("08:10", "A001", 4, 1),
    row("08:20", "A003", 4, 1),
    row("08:30", "A003", 4, 1),
    row("08:45", "A007", 2, 1),
    row("09:00", "A010", 0, 0),
]
