"""How many people each queue will serve on a day, with a likely range, for planning staff ahead.

The forecast is the queue's usual number for that day of the week, drawn towards its usual
number for any day when few such days are known.  A queue without earlier days gets the
usual number of all queues.  The range comes from how far earlier days lay from a forecast
made without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.plans.tickets import ticket_wait_times
from queuelens.sources.snapshots import QUEUE_DAY

#: The usual number of any day counts as much as this many days of the same day of the week.
ANY_DAY_WEIGHT = 2

#: Shares of earlier days that lay below the range and below its upper end.
RANGE = (0.1, 0.9)


def queue_day_visitors(df: DataFrame) -> DataFrame:
    """People served per queue-day, each ticket counted once; rows without a queue or date are left out."""
    waits = ticket_wait_times(df.filter("queue_id is not null and date is not null"))
    return waits.groupBy(*QUEUE_DAY).agg(F.sum("people").alias("visitors"))


def _expected(days: DataFrame, usual: DataFrame, mean: float, among: bool = False) -> DataFrame:
    """Add the ``expected`` visitors of each queue-day, and whether its queue was ``known``.

    ``usual`` has the number of days and visitors per queue and day of the week.  With ``among``,
    the queue-days are among those counted there, and each is taken out of its own forecast.
    """
    side = lambda rows, tag: rows.select(*[F.col(c).alias(f"{tag}_{c}") for c in rows.columns])
    same = lambda tag: F.col("office").eqNullSafe(F.col(f"{tag}_office")) & (F.col("queue_id") == F.col(f"{tag}_queue_id"))
    any_day = usual.groupBy("office", "queue_id").agg(F.sum("days").alias("days"), F.sum("people").alias("people"))
    rows = days.join(side(any_day, "any"), same("any"), "left")
    rows = rows.join(side(usual, "like"), same("like") & (F.weekday("date") == F.col("like_weekday")), "left")
    own_days, own_people = (F.lit(1), F.col("visitors")) if among else (F.lit(0), F.lit(0))
    count = lambda name, own: F.coalesce(F.col(name) - own, F.lit(0))
    n = count("any_days", own_days)
    any_mean: Column = F.when(n > 0, count("any_people", own_people) / n).otherwise(F.lit(mean))
    people = count("like_people", own_people) + ANY_DAY_WEIGHT * any_mean
    expected = F.when(n > 0, people / (count("like_days", own_days) + ANY_DAY_WEIGHT)).otherwise(F.lit(mean))
    return rows.select(*days.columns, expected.alias("expected"), (n > 0).alias("known"))


def _stored_usual(spark: SparkSession, path: str) -> tuple[DataFrame, float]:
    usual = spark.read.parquet(f"{path}/usual")
    return usual, usual.agg(F.sum("people") / F.sum("days")).first()[0] or 0.0


def train_visitor_model(days: DataFrame, path: str) -> None:
    """Learn from queue-days with their ``visitors`` and store the model under ``path``."""
    usual = days.groupBy("office", "queue_id", F.weekday("date").alias("weekday"))
    usual.agg(F.count("*").alias("days"), F.sum("visitors").alias("people")).write.mode("overwrite").parquet(f"{path}/usual")
    usual, mean = _stored_usual(days.sparkSession, path)
    known = _expected(days, usual, mean, among=True).filter("known").select("known", "visitors", "expected")
    new = days.select(F.lit(False).alias("known"), "visitors", F.lit(mean).alias("expected"))
    spread = F.percentile_approx(F.col("visitors") / F.col("expected"), list(RANGE), 10_000)
    known.union(new).groupBy("known").agg(spread.alias("spread")).write.mode("overwrite").parquet(f"{path}/spread")


def forecast_days(days: DataFrame, path: str) -> DataFrame:
    """Add ``forecast``, ``low`` and ``high`` to queue-days, by the model stored under ``path``.

    A model that has seen no day forecasts 0.
    """
    usual, mean = _stored_usual(days.sparkSession, path)
    spread = dict(days.sparkSession.read.parquet(f"{path}/spread").collect())  # two rows at most
    rows = _expected(days, usual, mean)
    end = lambda k: F.when(F.col("known"), spread.get(True, spread.get(False, (1.0, 1.0)))[k]).otherwise(spread.get(False, (1.0, 1.0))[k])
    return rows.select(
        *days.columns,
        F.col("expected").alias("forecast"),
        (F.col("expected") * F.least(end(0), F.lit(1.0))).alias("low"),
        (F.col("expected") * F.greatest(end(1), F.lit(1.0))).alias("high"),
    )


def coming_days(days: DataFrame) -> DataFrame:
    """The seven days after the last one, for each queue those days of the week on which it has served people."""
    last = F.lit(days.agg(F.max("date")).first()[0]).cast("date")
    seen = days.select("office", "queue_id", F.weekday("date").alias("weekday")).distinct()
    ahead = F.pmod(F.col("weekday") - F.weekday(last) - 1, F.lit(7)) + 1
    return seen.select("office", "queue_id", F.date_add(last, ahead.cast("int")).alias("date"))


def forecast_visitors(df: DataFrame, path: str, test_from: str = "2025-04-14") -> DataFrame:
    """Learn from days before ``test_from`` and forecast each later queue-day, beside its real ``visitors``.

    The model is stored under ``path``/model, and forecasts for the seven days after the last
    date under ``path``/coming.
    """
    days, start = queue_day_visitors(df).checkpoint(), F.lit(test_from).cast("date")
    train_visitor_model(days.filter(F.col("date") < start), f"{path}/model")
    forecast_days(coming_days(days), f"{path}/model").write.mode("overwrite").parquet(f"{path}/coming")
    return forecast_days(days.filter(F.col("date") >= start), f"{path}/model")
