"""Aggregate expressions with the null rules the queue analyses rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_mean(c: Column | str) -> Column:
    """Mean that is null as soon as any input is null.

    Spark's ``avg`` skips nulls; the analyses treat a missing reading as
    making the whole mean unknown.  Both counts are partial aggregates, so the
    expression still combines map-side.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def threshold_label(value: Column, name: Column, above: float) -> Column:
    """``name`` when ``value`` is strictly above ``above``, '' when not, null when value is null."""
    return F.when(value > above, name).when(value <= above, F.lit(""))
