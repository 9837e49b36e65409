"""Visitor forecasts: accuracy on later days, worked numbers, and what a forecast may depend on."""

import datetime as dt
import os

from pyspark.sql import functions as F

from queuelens.plans import forecasts, jobs
from snapshot_rows import enriched, row


def _day(date, people, **at):
    return [row("08:00", "A000", people, 1, date=date, **at), row("09:00", f"A{people:03d}", 0, 1, date=date, **at)]


def test_forecasts_beat_the_mean_and_ranges_hold_most_days(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = jobs.forecast_visitors(spark, folder).persist()
    days = forecasts.queue_day_visitors(jobs.enriched(spark, folder)).persist()
    usual, = days.filter("date < '2025-04-14'").agg(F.avg("visitors")).first()
    n, error, plain, held, ordered = found.agg(
        F.count("*"), F.avg(F.abs(F.col("forecast") - F.col("visitors"))), F.avg(F.abs(F.col("visitors") - usual)),
        F.avg(F.expr("int(visitors between low and high)")), F.count_if(F.expr("0 <= low and low <= forecast and forecast <= high")),
    ).first()
    assert n == ordered == days.filter("date >= '2025-04-14'").count()
    assert error <= 0.8 * plain, (error, plain)
    assert 0.65 <= held <= 0.95, held


def test_worked_forecasts_and_coming_days(spark, scratch):
    # Two Mondays with 10 and 20 people and a Tuesday with 30; the queue of office b is new.
    rows = _day("2025-04-01", 30) + _day("2025-03-31", 10) + _day("2025-04-07", 20)
    seen = {}
    for later in (5, 50):
        test = _day("2025-04-14", later) + _day("2025-04-16", later) + _day("2025-04-14", later, office="b")
        found = forecasts.forecast_visitors(enriched(spark, rows + test + test), f"{scratch}/{later}").collect()
        assert {r.visitors for r in found} == {later}
        seen[later] = sorted((r.office == "b", r.date, r.forecast, r.low, r.high) for r in found)
    assert seen[5] == seen[50]
    monday, wednesday = dt.date(2025, 4, 14), dt.date(2025, 4, 16)
    assert [r[:3] for r in seen[5]] == [(False, monday, 17.5), (False, wednesday, 20.0), (True, monday, 20.0)]
    coming = spark.read.parquet(f"{scratch}/5/coming").collect()
    # After Wednesday the 16th: the known queue on Monday, Tuesday and Wednesday, the new one on Monday.
    assert sorted((r.office == "b", r.date.day) for r in coming) == [(False, 21), (False, 22), (False, 23), (True, 21)]


def test_without_earlier_days_or_rows(spark, scratch):
    found = forecasts.forecast_visitors(enriched(spark, _day("2025-04-15", 4)), f"{scratch}/new").collect()
    assert [(r.visitors, r.forecast, r.low, r.high) for r in found] == [(4, 0.0, 0.0, 0.0)]
    assert forecasts.forecast_visitors(enriched(spark, []), f"{scratch}/none").count() == 0
