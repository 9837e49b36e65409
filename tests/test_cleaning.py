import datetime as dt

from snapshot_rows import enriched, row


def _one(spark, **kw):
    return enriched(spark, [row(**kw)]).collect()[0]


def test_tickets_become_people_served(spark):
    cases = {
        "A012": 12.0, "012": 12.0, "AB12": 12.0, "A1B2": 12.0, "A 12": 12.0,
        "A": 0.0, "A/12": 0.0, "": 0.0, None: 0.0, "A-12": -12.0, "A1.5": 1.5,
        "1e3": 13.0, "Ł012": 12.0, "—": 0.0,
    }
    rows = [row("10:00", t, 1, 1, name=str(i)) for i, t in enumerate(cases)]
    got = {r.queue_name: r.served for r in enriched(spark, rows).collect()}
    assert got == {str(i): v for i, v in enumerate(cases.values())}


def test_dates_times_and_weekdays(spark):
    cases = [
        ("2020-01-13", "00:30", dt.datetime(2020, 1, 12, 23, 30), 1800, "Monday"),
        ("2020-01-13", "9:05", dt.datetime(2020, 1, 13, 8, 5), 32700, "Monday"),
        ("2020-01-11", "10:00", dt.datetime(2020, 1, 11, 9, 0), 36000, None),
        ("2020-02-30", "10:00", None, 36000, None),
        ("2020-01-13", "24:00", None, None, "Monday"),
        ("2025-03-30", "02:30", dt.datetime(2025, 3, 30, 1, 30), 9000, None),
        ("2020-10-25", "02:30", dt.datetime(2020, 10, 25, 0, 30), 9000, None),
        ("2025-13-01", "10:00", None, 36000, None),
        ("2025-3-3", "7:05", dt.datetime(2025, 3, 3, 6, 5), 25500, "Monday"),
    ]
    rows = [row(t, "A1", 1, 1, date=d, name=str(i)) for i, (d, t, *_rest) in enumerate(cases)]
    got = {r.queue_name: r for r in enriched(spark, rows).collect()}
    for i, (_d, _t, ts, time_s, weekday) in enumerate(cases):
        r = got[str(i)]
        assert r.ts == ts, (i, r.ts)
        assert r.time_s == time_s, i
        assert r.weekday == weekday, i


def test_every_row_is_kept(spark):
    rows = [row("10:00", "A1", 1, 1)] * 3 + [row("bad", None, None, None, date="x")]
    assert enriched(spark, rows).count() == 4


def test_day_of_week_and_name_are_null_without_a_date(spark):
    from pyspark.sql import functions as F

    from queuelens.functions.cleaning import day_name, day_of_week

    df = spark.createDataFrame([(dt.date(2025, 3, 9),), (dt.date(2025, 3, 10),), (None,)], "d date")
    got = [(r.n, r.name) for r in df.select(day_of_week(F.col("d")).alias("n"), day_name(F.col("d")).alias("name")).collect()]
    assert got == [(7, "Sunday"), (1, "Monday"), (None, None)]
