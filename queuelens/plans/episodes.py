"""What happens in queues over a day and over weeks: a common clock, crowded spells, typical days, lasting shifts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.operators.filters import open_snapshots
from queuelens.operators.numbering import number_states, queue_day_window
from queuelens.sources.snapshots import QUEUE_DAY


def office_waiting_timeline(df: DataFrame, step_s: int = 600, max_age_s: int = 900) -> DataFrame:
    """People waiting and counters staffed in each office at common ticks of the clock.

    A queue stands at a tick with its latest row, if that is at most ``max_age_s`` old.  Each
    row is spread over the few ticks until it is too old or the next one comes, so rows and
    ticks are never all compared.
    """
    states = number_states(df.filter("queue_id is not null and date is not null and time_s is not null"))
    latest = states.groupBy(*QUEUE_DAY, "time_s").agg(F.max_by(F.struct("queue_length", "open_counters"), "last_slot").alias("row"))
    following = F.lead("time_s").over(queue_day_window().orderBy("time_s"))
    first = F.ceil(F.col("time_s") / step_s)
    last = F.floor(F.least(F.col("time_s") + max_age_s, F.coalesce(following, F.lit(86400)) - 1, F.lit(86399)) / step_s)
    ticks = latest.withColumns({"first": first, "last": last}).filter("first <= last")
    ticks = ticks.select("office", "date", "row.*", F.explode(F.sequence("first", "last")).alias("tick"))
    known = lambda name: F.sum(F.when(F.col(name) >= 0, F.col(name)))
    return ticks.groupBy("office", "date", (F.col("tick") * step_s).cast("int").alias("tick_s")).agg(
        F.count(F.lit(1)).alias("queues"), known("queue_length").alias("waiting"), known("open_counters").alias("counters")
    )


def congestion_episodes(df: DataFrame, above: int = 50) -> DataFrame:
    """Every unbroken spell of a queue-day with more than ``above`` people waiting.

    Rows without a time or queue length are passed over and break nothing.
    """
    states = number_states(df).filter("time_s is not null and queue_length is not null")
    day = queue_day_window().orderBy("first_slot")
    over = F.col("queue_length") > above
    begins = over & ~F.coalesce(F.lag(over).over(day), F.lit(False))
    states = states.withColumns({"begins": begins.cast("int"), "following_s": F.lead("time_s").over(day)})
    spells = states.withColumn("spell", F.sum("begins").over(day)).filter(over)
    out = spells.groupBy(*QUEUE_DAY, "spell").agg(
        F.min("first_slot").alias("slot"),
        F.min("time_s").alias("start_s"),
        F.max("time_s").alias("last_s"),
        F.max_by("following_s", "first_slot").alias("cleared_s"),
        F.max("queue_length").alias("peak_queue_length"),
        F.max("open_counters").alias("max_open_counters"),
    )
    return out.drop("spell")


def _loaded(df: DataFrame) -> DataFrame:
    """Active rows that tell how many people wait in a known queue on a known date."""
    return open_snapshots(df, "active").filter("queue_id is not null and date is not null and queue_length >= 0")


def day_profiles(df: DataFrame) -> DataFrame:
    """``profile``: each queue-day's mean queue length of hours 0 to 23, as shares of their sum."""
    hours = _loaded(df).filter("time_s is not null").groupBy(*QUEUE_DAY, F.floor(F.col("time_s") / 3600).cast("int").alias("hour"))
    hours = hours.agg(F.avg("queue_length").alias("load"))
    days = hours.groupBy(*QUEUE_DAY).agg(*[F.sum(F.when(F.col("hour") == h, F.col("load")).otherwise(0.0)).alias(f"h{h}") for h in range(24)])
    loads = [F.col(f"h{h}") for h in range(24)]
    total = sum(loads[1:], loads[0])
    return days.filter(total > 0).select(*QUEUE_DAY, F.array(*[load / total for load in loads]).alias("profile"))


def cluster_day_profiles(df: DataFrame, k: int = 4, seeds: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Queue-days in ``k`` groups by the shape of their load, the best of several starts of k-means."""
    profiles = day_profiles(df).withColumn("features", array_to_vector("profile")).persist()
    if profiles.isEmpty():
        return profiles.select(*QUEUE_DAY, "profile", F.lit(0).alias("cluster"))
    fits = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-7, predictionCol="cluster").fit(profiles) for seed in seeds]
    best = min(fits, key=lambda model: model.summary.trainingCost)
    return best.transform(profiles).select(*QUEUE_DAY, "profile", "cluster")


def levels_of(loads: np.ndarray, min_days: int, penalty: float) -> list[int]:
    """Where levels begin in the cheapest split: squared distances to their means, plus a charge per further level.

    Ties go to fewer levels, then to earlier shifts.
    """
    n = len(loads)
    noise = float(np.square(np.diff(loads)).mean() / 2) if n > 1 else 0.0
    centred = loads - loads.mean()
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (centred, centred**2))
    spread = lambda a, b: max(squares[b] - squares[a] - (sums[b] - sums[a]) ** 2 / (b - a), 0.0)
    best: list[tuple[float, int, list[int]] | None] = [None] * (n + 1)
    for end in range(1, n + 1):
        found = [(spread(0, end), 1, [0])] if end >= min_days or end == n else []
        for start in range(min_days, end - min_days + 1):
            if best[start] is not None:
                cost, levels, begins = best[start]
                found.append((cost + spread(start, end) + penalty * noise, levels + 1, [*begins, start]))
        if found:
            least = min(cost for cost, *_ in found)
            best[end] = min((f for f in found if f[0] <= least + 1e-9 * (1 + squares[-1])), key=lambda f: f[1:])
    return best[n][2]


def queue_level_shifts(df: DataFrame, min_days: int = 5, penalty: float = 15) -> DataFrame:
    """Levels that a queue's daily load kept for at least ``min_days`` dates, and the change between them.

    One queue's dates are split in one task: a row per date, so years of history stay small.
    """
    days = _loaded(df).groupBy(*QUEUE_DAY).agg(F.avg("queue_length").alias("load"))

    def split(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for queues in groups:
            for dates, loads, office, queue_id in zip(queues["dates"], queues["loads"], queues["office"], queues["queue_id"]):
                loads = np.asarray(loads, float)
                begins = levels_of(loads, min_days, penalty)
                ends = [*begins[1:], len(loads)]
                means = [loads[a:b].mean() for a, b in zip(begins, ends)]
                yield pd.DataFrame(
                    {
                        "office": office,
                        "queue_id": queue_id,
                        "level": range(1, len(begins) + 1),
                        "from_date": [dates[a] for a in begins],
                        "to_date": [dates[b - 1] for b in ends],
                        "days": [b - a for a, b in zip(begins, ends)],
                        "mean_load": means,
                        "change": [None, *np.diff(means)],
                    }
                )

    history = F.array_sort(F.collect_list(F.struct("date", "load")))
    queues = days.groupBy("office", "queue_id").agg(history.alias("h")).select(
        "office", "queue_id", F.col("h.date").alias("dates"), F.col("h.load").alias("loads")
    )
    result = "office string, queue_id long, level int, from_date date, to_date date, days int, mean_load double, change double"
    return queues.mapInPandas(split, result)
