"""Numbering snapshots within their queue-day, with repeated rows collapsed.

Rows of a queue-day that agree on every column the analyses look at are
interchangeable, so they become one *poll state* carrying a ``copies`` count; a
state's rows take the consecutive numbers ``first_slot .. last_slot``.  Rows are
shuffled and sorted once, by queue-day, which brings repeated rows next to each
other: windows over that order both number rows and collapse them, and no task
has to hold more than it sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuelens.operators.filters import select_rows
from queuelens.sources.snapshots import QUEUE_DAY
from queuelens.sources.tables import spread_by

#: Time order of snapshots within a queue-day; rows tied on all of these are interchangeable.
TIME_ORDER = ["time_s", "served", "queue_length", "open_counters", "status"]

#: Values every poll state carries: what the slot and verdict steps read.
STATE_VALUES = ["time_s", "served", "queue_length", "open_counters", "status", "queue_name"]


#: Keys of a queue-day in the order rows are sorted by: numbers tell most rows apart, and compare fastest.
SORTED_DAY = ["queue_id", "date", "office"]


def queue_day_window() -> Window:
    return Window.partitionBy(*SORTED_DAY)


def number_states(df: DataFrame, order: list[str] = TIME_ORDER, extra: tuple[str, ...] = ()) -> DataFrame:
    """Collapse interchangeable rows into states and number them in ``order`` within each queue-day.

    A state is a distinct combination of ``order``, the columns every step
    reads and ``extra`` columns a caller needs; it carries ``copies``,
    ``first_slot`` and ``last_slot`` (the numbers of its rows), ``is_last`` and
    ``next_*`` values of the following state.  Columns not in ``order`` break
    ties, so the numbering is deterministic.
    """
    carried = order + [c for c in [*STATE_VALUES, *extra] if c not in order]
    w = queue_day_window().orderBy(*[F.col(c).asc_nulls_last() for c in carried])
    rows = spread_by(df.select(*QUEUE_DAY, *carried), QUEUE_DAY)
    repeated = F.lead(F.lit(1)).over(w).isNotNull()
    for c in reversed(carried):
        repeated &= F.col(c).eqNullSafe(F.lead(c).over(w))
    states = rows.withColumns({"last_slot": F.row_number().over(w), "repeated": repeated}).filter(~F.col("repeated"))
    before = F.coalesce(F.lag("last_slot").over(w), F.lit(0))
    nexts = {f"next_{c}": F.lead(c).over(w) for c in ("time_s", "served", "queue_length", "open_counters")}
    nexts["is_last"] = F.lead(F.lit(1)).over(w).isNull()
    return states.drop("repeated").withColumns({"first_slot": before + 1, "copies": (F.col("last_slot") - before).cast("long"), **nexts})


def number_snapshots(df: DataFrame, order: list[str] = TIME_ORDER, **selectors) -> DataFrame:
    """Number every snapshot in its queue-day in time order, with the successor's number.

    One output row per input row; ``next_slot`` is null on the day's last row.
    ``selectors`` (office, queue_id, date) filter the result; being window
    keys, they are pushed below the window to the scan.
    """
    states = number_states(df, order)
    rows = states.withColumn("slot", F.explode(F.sequence(F.col("first_slot"), F.col("last_slot"))))
    last_row = F.col("is_last") & (F.col("slot") == F.col("last_slot"))
    rows = rows.withColumn("next_slot", F.when(~last_row, F.col("slot") + 1).cast("int"))
    out = rows.select(
        *QUEUE_DAY, "queue_name", "time_s", "served", "queue_length", "open_counters", "status",
        F.col("slot").cast("int").alias("slot"), "next_slot",
    )
    return select_rows(out, **selectors)
