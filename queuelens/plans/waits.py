"""Waiting time per time slot, inferred from queue counters alone.

A *slot* runs from a staffed snapshot to the very next snapshot of its
queue-day, staffed or not.  During a slot the tickets issued run from
``a = served + queue_length`` at its start to ``b`` at its end (arrivals), and
the tickets called run from ``s = served`` at its start to ``e`` at its end
(service).  An arrival slot x is paired with every service slot y of the
same queue-day, itself and earlier ones included, when ``a < b`` and

* ``a < s and e < b``  (service strictly inside the arrivals), or
* ``s <= b and b < e``  (service crosses the upper end), or
* ``s < a and a <= e``  (service crosses the lower end).

A pair's wait is y's midpoint minus x's midpoint, floored at 0, and the
estimate is the plain mean over pairs per arrival slot.  The test misses a
service range that shares an end with the arrivals and accepts ranges that
touch from outside; a counter that goes backwards (a blank ticket reads as
0) can pair one slot with many.  These biases are kept on purpose so that
the estimate stays comparable with earlier analyses.

All queue-days are estimated in one plan.  Interchangeable repeated rows are
collapsed and carried as weights, and every slot is compared with the list of
its queue-day's slots where the queue-day was numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens.functions.cleaning import day_name, day_of_week
from queuelens.operators.filters import select_rows
from queuelens.operators.numbering import TIME_ORDER, number_states, queue_day_window
from queuelens.sources.snapshots import QUEUE_DAY
from queuelens.sources.tables import spread_by


def _staffed() -> Column:
    """Counters are staffed; a missing count is not."""
    return F.coalesce(F.col("open_counters") > 0, F.lit(False))


SLOT_COLUMNS = [
    "office", "queue_id", "date", "queue_name", "slot", "next_slot", "open_counters",
    "start_time_s", "end_time_s", "start_issued", "end_issued", "start_served", "end_served",
    "start_queue_length", "end_queue_length",
]

#: Columns of the wait estimate.
WAIT_SCHEMA = T.StructType(
    [
        T.StructField("office", T.StringType()),
        T.StructField("queue_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("queue_name", T.StringType()),
        T.StructField("mid_s", T.DoubleType()),
        T.StructField("width_s", T.IntegerType()),
        T.StructField("mean_wait_s", T.DoubleType()),
    ]
)

WAIT_COLUMNS = WAIT_SCHEMA.fieldNames()


def _verdict(nonzero_length: Column, null_length: Column, served_nonzero: Column) -> Column:
    return (
        F.when((nonzero_length == 0) & (null_length > 0), F.lit("unknown"))
        .when(nonzero_length == 0, F.lit("no_queue"))
        .when(served_nonzero == 0, F.lit("none_served"))
        .otherwise(F.lit("ok"))
    )


def _verdict_counts(agg) -> tuple[Column, Column, Column]:
    ql = F.col("queue_length")
    return (
        agg(_staffed() & ql.isNotNull() & (ql != 0)),
        agg(_staffed() & ql.isNull()),
        agg(_staffed() & (F.col("served") != 0)),
    )


def queue_day_eligibility(df: DataFrame, **selectors) -> DataFrame:
    """Whether a wait can be estimated for each queue-day, judged on its staffed snapshots.

    ``unknown``: no staffed queue length is known to be non-zero and some are
    missing; ``no_queue``: no staffed rows or all their queue lengths are 0;
    ``none_served``: every staffed row has served 0; otherwise ``ok``.
    """
    out = df.groupBy(*QUEUE_DAY).agg(*[c.alias(n) for c, n in zip(_verdict_counts(F.count_if), ("nz", "nl", "sv"))])
    out = out.select(*QUEUE_DAY, _verdict(F.col("nz"), F.col("nl"), F.col("sv")).alias("verdict"))
    return select_rows(out, **selectors)


def _annotated_states(df: DataFrame, order: list[str], extra: tuple[str, ...] = ()) -> DataFrame:
    """Numbered states with the queue-day's verdict and display name, in one window stage."""
    states = number_states(df, order, extra=extra)
    day = queue_day_window()
    nz, nl, sv = (c.over(day) for c in _verdict_counts(lambda p: F.sum(F.when(p, 1).otherwise(0))))
    staffed_slot = F.when(_staffed(), F.col("first_slot"))
    return states.withColumns(
        {
            "verdict": _verdict(nz, nl, sv),
            "day_queue_name": F.min_by(F.when(_staffed(), F.col("queue_name")), staffed_slot).over(day),
        }
    )


def _slot_struct(kind_self: bool) -> Column:
    """Slot fields of a state: a run of zero-length slots between copies, or the step to the next state."""
    issued = F.col("served") + F.col("queue_length")
    if kind_self:
        end = {
            "end_time_s": F.col("time_s"), "end_served": F.col("served"),
            "end_queue_length": F.col("queue_length"), "end_issued": issued,
        }
        lo, hi = F.col("first_slot"), F.col("last_slot") - 1
        present = F.col("copies") > 1
    else:
        end = {
            "end_time_s": F.col("next_time_s"), "end_served": F.col("next_served"),
            "end_queue_length": F.col("next_queue_length"),
            "end_issued": F.col("next_served") + F.col("next_queue_length"),
        }
        lo = hi = F.col("last_slot")
        present = ~F.col("is_last")
    fields = [
        lo.cast("int").alias("slot_lo"), hi.cast("int").alias("slot_hi"),
        F.col("time_s").alias("start_time_s"), end["end_time_s"].alias("end_time_s"),
        issued.alias("start_issued"), end["end_issued"].alias("end_issued"),
        F.col("served").alias("start_served"), end["end_served"].alias("end_served"),
        F.col("queue_length").alias("start_queue_length"), end["end_queue_length"].alias("end_queue_length"),
    ]
    return F.when(present, F.struct(*fields))


def _slot_groups(states: DataFrame) -> DataFrame:
    """Slots of staffed states as groups of identical slots with consecutive numbers."""
    staffed = states.filter(_staffed())
    slots = staffed.select(
        *QUEUE_DAY, "queue_name", "open_counters", "verdict", "day_queue_name",
        F.inline(F.array(_slot_struct(True), _slot_struct(False))),
    ).filter("slot_lo is not null")
    return slots.withColumn("weight", (F.col("slot_hi") - F.col("slot_lo") + 1).cast("long"))


def _groups_for(df: DataFrame, successor: str, order: list[str]) -> DataFrame:
    """Slot groups whose end is the next row of the queue-day (``id``) or of the letter (``letter``)."""
    if successor == "id":
        return _slot_groups(_annotated_states(df, order))
    if successor == "letter":
        if order != TIME_ORDER:
            raise ValueError("slots linked by letter use the time order")
        return _letter_slot_groups(df)
    raise ValueError(f"unknown successor {successor!r}; use id or letter")


def _selected_groups(df: DataFrame, successor: str, order: list[str], selectors: dict) -> DataFrame:
    """Slot groups of the selected rows, filtered before they are numbered.

    With slots linked by letter, queues of an office-day mix, so ``queue_id`` filters the result instead.
    """
    early = {k: v for k, v in selectors.items() if successor == "id" or k != "queue_id"}
    return _groups_for(select_rows(df, **early), successor, order)


def service_slots(df: DataFrame, successor: str = "id", order: list[str] = TIME_ORDER, **selectors) -> DataFrame:
    """One row per staffed snapshot with a successor, with counters at both ends of its slot.

    ``selectors`` (office, queue_id, date) filter the result; the filter
    reaches the scan because they are keys of every step.
    """
    groups = _selected_groups(df, successor, order, selectors)
    rows = groups.withColumn("slot", F.explode(F.sequence(F.col("slot_lo"), F.col("slot_hi"))))
    rows = rows.withColumn("next_slot", (F.col("slot") + 1).cast("int"))
    return select_rows(rows.select(*SLOT_COLUMNS), **selectors)


#: What a service slot shows to an arrival slot: tickets called at both ends, its midpoint, and its slot numbers.
SERVICE_VALUES = ["s", "e", "mid_y", "y_slot_lo", "y_slot_hi"]

#: What a slot shows as an arrival slot: its slot numbers, clock times, tickets issued at both ends, and the queue met.
ARRIVAL_VALUES = ["x_slot_lo", "x_slot_hi", "x_start", "x_end", "a", "b", "x_start_queue_length"]


def _slot_list(present: Column, slot_lo: Column, slot_hi: Column, start: list[Column], end: list[Column]) -> Column:
    """The slots of a group as one list; ``start`` and ``end`` hold time, tickets called and issued, and queue length."""
    (start_s, start_served, start_issued, length), (end_s, end_served, end_issued) = start, end
    arrival = [slot_lo, slot_hi, start_s, end_s, start_issued, end_issued, length]
    service = [start_served, end_served, (start_s + end_s) / 2, slot_lo, slot_hi]
    values = zip([*ARRIVAL_VALUES, *SERVICE_VALUES], [*arrival, *service])
    return F.collect_list(F.when(present, F.struct(*[value.alias(name) for name, value in values])))


def _met_services(days: DataFrame) -> DataFrame:
    """One row per arrival slot and service slot of a queue-day that meet the three-clause test, with the wait.

    ``days`` has one row per queue-day, with the lists ``steps`` of slots that may have arrivals and
    ``services`` of all its slots.  Rows are unnested where the lists are, which are never copied.
    """
    kept = [*QUEUE_DAY, "x_queue_name"]
    listed = days.select(*kept, "steps", *[F.col(f"services.{n}").alias(f"all_{n}") for n in SERVICE_VALUES])
    lists = [f"all_{n}" for n in SERVICE_VALUES]
    arrivals = listed.select(*kept, *lists, F.inline("steps")).select(*kept, *lists, *ARRIVAL_VALUES).filter("a < b")
    pairs = arrivals.select(*kept, *ARRIVAL_VALUES, *lists[1:], F.posexplode("all_s").alias("at", "s"))
    pairs = pairs.select(*kept, *ARRIVAL_VALUES, "s", *[F.get(f"all_{n}", F.col("at")).alias(n) for n in SERVICE_VALUES[1:]])
    a, b, s, e = (F.col(c) for c in "abse")
    pairs = pairs.filter((a < b) & (((a < s) & (e < b)) | ((s <= b) & (b < e)) | ((s < a) & (a <= e))))
    mid_x = (F.col("x_start") + F.col("x_end")) / 2
    wait = F.col("mid_y") - mid_x
    numbers = lambda side: F.col(f"{side}_slot_hi") - F.col(f"{side}_slot_lo") + 1
    return pairs.withColumns(
        {
            "mid_s": mid_x.cast("double"),
            "width_s": (F.col("x_end") - F.col("x_start")).cast("int"),
            "wait_s": F.when(wait < 0, F.lit(0.0)).otherwise(wait).cast("double"),
            "weight": (numbers("x") * numbers("y")).cast("long"),
        }
    )


def _pairs(states: DataFrame) -> DataFrame:
    """Arrival and service slots of eligible queue-days that meet the three-clause test.

    ``states`` are numbered states.  Each queue-day becomes one row with the list of its slots,
    where it was numbered, and every arrival slot is compared with that one list.  Polls per day
    bound the list.  Only slots between states have arrivals; the zero-length ones between
    copies of a state serve at most.
    """
    served, last, time_s, length = (F.col(c) for c in ("served", "last_slot", "time_s", "queue_length"))
    start = [time_s, served, served + length, length]
    following = [F.col("next_time_s"), F.col("next_served"), F.col("next_served") + F.col("next_queue_length")]
    nz, nl, sv = _verdict_counts(F.count_if)
    days = states.groupBy(*QUEUE_DAY).agg(
        _verdict(nz, nl, sv).alias("verdict"),
        F.min_by(F.when(_staffed(), F.col("queue_name")), F.when(_staffed(), F.col("first_slot"))).alias("x_queue_name"),
        _slot_list(_staffed() & ~F.col("is_last"), last, last, start, following).alias("steps"),
        _slot_list(_staffed() & (F.col("copies") > 1), F.col("first_slot"), last - 1, start, start[:3]).alias("repeats"),
    )
    return _met_services(days.filter("verdict = 'ok'").withColumn("services", F.concat("steps", "repeats")))


def _letter_pairs(groups: DataFrame) -> DataFrame:
    """As :func:`_pairs`, over slot groups whose ends were found by ticket letter."""
    start, end = (
        [F.col(f"{at}_{c}") for c in ("time_s", "served", "issued")] for at in ("start", "end")
    )
    slots = _slot_list(F.lit(True), F.col("slot_lo"), F.col("slot_hi"), [*start, F.col("start_queue_length")], end)
    days = groups.filter("verdict = 'ok'").groupBy(*QUEUE_DAY, F.col("day_queue_name").alias("x_queue_name")).agg(slots.alias("steps"))
    return _met_services(days.withColumn("services", F.col("steps")))


def _selected_pairs(df: DataFrame, successor: str, order: list[str], selectors: dict) -> DataFrame:
    """Pairs of the selected rows, filtered before they are numbered."""
    if successor == "id":
        return _pairs(number_states(select_rows(df, **selectors), order))
    return _letter_pairs(_selected_groups(df, successor, order, selectors))


def match_slots(df: DataFrame, successor: str = "id", order: list[str] = TIME_ORDER, **selectors) -> DataFrame:
    """Every (arrival slot, service slot) pair of eligible queue-days that meets the test."""
    pairs = _selected_pairs(df, successor, order, selectors)
    pairs = pairs.withColumn("arrival_slot", F.explode(F.sequence(F.col("x_slot_lo"), F.col("x_slot_hi"))))
    pairs = pairs.withColumn("service_slot", F.explode(F.sequence(F.col("y_slot_lo"), F.col("y_slot_hi"))))
    out = pairs.select(
        *QUEUE_DAY, "arrival_slot", "service_slot", F.col("x_start").alias("start_time_s"),
        "mid_s", "width_s", "wait_s",
    )
    return select_rows(out, **selectors)


def _weighted_mean(value: str, weight: str = "weight") -> Column:
    known = F.col(value).isNotNull()
    total = F.sum(F.when(known, F.col(weight)))
    return F.sum(F.when(known, F.col(value) * F.col(weight))) / total


def mean_wait_per_slot(pairs: DataFrame) -> DataFrame:
    """Mean wait per queue-day and arrival slot (midpoint, width), each pair weighing the same.

    It is unknown as soon as the wait of one pair is, as after a poll whose time can't be read.
    """
    all_known = F.count("wait_s") == F.count(F.lit(1))
    # The name is the queue-day's; as a key it spares the sort that the least of a text would take.
    out = pairs.groupBy(*QUEUE_DAY, F.col("x_queue_name").alias("queue_name"), "mid_s", "width_s").agg(
        F.when(all_known, _weighted_mean("wait_s")).alias("mean_wait_s")
    )
    return out.select(*WAIT_COLUMNS)


def wait_time_by_slot(
    df: DataFrame,
    order: list[str] = TIME_ORDER,
    office: str | None = None,
    queue_id: int | None = None,
    date: str | None = None,
    successor: str = "id",
) -> DataFrame:
    """Estimated mean waiting time per arrival slot for every eligible queue-day.

    Selectors filter the snapshots before they are numbered, so they reach the scan.
    """
    selectors = {"office": office, "queue_id": queue_id, "date": date}
    out = mean_wait_per_slot(_selected_pairs(df, successor, order, selectors))
    return select_rows(out, **selectors)


def wait_by_queue_length(df: DataFrame) -> DataFrame:
    """Mean estimated wait by the queue length met at the start of the arrival slot, all dates pooled."""
    pairs = _pairs(number_states(df))
    pairs = pairs.filter(F.col("x_start_queue_length").isNotNull())
    return pairs.groupBy("office", "queue_id", F.col("x_start_queue_length").alias("start_queue_length")).agg(
        F.sum("weight").alias("pairs"), _weighted_mean("wait_s").alias("mean_wait_s")
    )


def _letter_slot_groups(df: DataFrame) -> DataFrame:
    """Slots whose end is found by ticket letter within the office-day, as the original analysis links them.

    A staffed row numbered n in its own queue-day ends a slot at every row of
    the same office, date and letter numbered n + 1, in any queue.  A state's
    rows hold a range of numbers, so the ends are the states of that letter whose
    range of numbers overlaps, rather than every row.

    All queues of an office-day are brought together once, before slots multiply with the queues that
    share a letter, so slots are neither shuffled nor stored.
    """
    states = _annotated_states(df, TIME_ORDER, extra=("queue_letter",))
    names = ["queue_id", "queue_name", "open_counters", "verdict", "day_queue_name"]
    values = ["time_s", "served", "queue_length"]
    start = [*names, "first_slot", "last_slot", *[F.col(c).alias(f"start_{c}") for c in values]]
    end = [F.col("first_slot").alias("end_lo"), F.col("last_slot").alias("end_hi"), *[F.col(c).alias(f"end_{c}") for c in values]]
    letters = spread_by(states, ["office", "date"]).groupBy("office", "date", "queue_letter").agg(
        F.collect_list(F.when(_staffed(), F.struct(*start))).alias("starts"), F.collect_list(F.struct(*end)).alias("ends")
    )
    listed = letters.select("office", "date", "starts", "ends", F.col("ends.end_lo").alias("lows"), F.col("ends.end_hi").alias("highs"))
    starts = listed.select("office", "date", "ends", "lows", "highs", F.inline("starts"))
    joined = starts.select("*", F.posexplode("lows").alias("at", "end_lo")).withColumn("end_hi", F.get("highs", F.col("at")))
    joined = joined.filter("first_slot + 1 <= end_hi and end_lo <= last_slot + 1").withColumn("end", F.get("ends", F.col("at")))
    return joined.select(
        "office", "queue_id", "date", "queue_name", "open_counters", "verdict", "day_queue_name",
        (F.greatest(F.col("first_slot") + 1, "end_lo") - 1).cast("int").alias("slot_lo"),
        (F.least(F.col("last_slot") + 1, "end_hi") - 1).cast("int").alias("slot_hi"),
        "start_time_s", "end.end_time_s",
        (F.col("start_served") + F.col("start_queue_length")).alias("start_issued"),
        (F.col("end.end_served") + F.col("end.end_queue_length")).alias("end_issued"),
        "start_served", "end.end_served", "start_queue_length", "end.end_queue_length",
    ).withColumn("weight", (F.col("slot_hi") - F.col("slot_lo") + 1).cast("long"))


def wait_time_by_slot_letter(df: DataFrame) -> DataFrame:
    """The wait estimate with each slot's end found by ticket letter, so queues sharing a letter mix.

    Equal to :func:`wait_time_by_slot` whenever letters and queue ids
    correspond one to one within an office-day.
    """
    return mean_wait_per_slot(_letter_pairs(_letter_slot_groups(df)))


#: Order of the original analysis: clock text sorted as text, ties in stored file order.
FILE_ORDER = ["time", "file_path", "row_index"]


def wait_time_by_slot_file_order(df: DataFrame) -> DataFrame:
    """The wait estimate with snapshots ordered by clock text, then by position in the stored files.

    ``df`` must carry ``file_path`` and ``row_index`` (see
    :func:`queuelens.sources.snapshots.read_snapshots_with_position`).
    Unpadded hours sort after padded ones, as text does, which can give
    slots of negative width.
    """
    return mean_wait_per_slot(_pairs(number_states(df, FILE_ORDER)))


def verdict_counts(eligibility: DataFrame) -> DataFrame:
    """Queue-days per office, date and eligibility verdict."""
    return eligibility.groupBy("office", "date", "verdict").agg(F.count(F.lit(1)).alias("queue_days"))


def queue_day_wait_summary(waits: DataFrame) -> DataFrame:
    """One line per queue-day with estimated waits: slots, mean and largest wait, first and last midpoint."""
    # The name is the queue-day's; as a key it spares the sort that the least of a text would take.
    out = waits.groupBy(*QUEUE_DAY, "queue_name").agg(
        F.count(F.lit(1)).alias("slots"),
        F.avg("mean_wait_s").alias("mean_wait_s"),
        F.max("mean_wait_s").alias("max_wait_s"),
        F.min("mid_s").alias("first_mid_s"),
        F.max("mid_s").alias("last_mid_s"),
    )
    return out.select(*QUEUE_DAY, "queue_name", "slots", "mean_wait_s", "max_wait_s", "first_mid_s", "last_mid_s")


def wait_time_by_hour(waits: DataFrame) -> DataFrame:
    """Typical estimated wait per queue and hour of day, pooled over dates."""
    rows = waits.withColumn("hour", F.floor(F.col("mid_s") / 3600).cast("int"))
    return rows.groupBy("office", "queue_id", "hour").agg(
        F.count(F.lit(1)).alias("slots"),
        F.countDistinct("date").alias("days"),
        F.avg("mean_wait_s").alias("mean_wait_s"),
    )


def wait_time_by_weekday(waits: DataFrame) -> DataFrame:
    """Estimated wait per office and day of week, pooled over dates, for planning by day.

    Each arrival slot's mean wait counts once; ``days`` is the number of
    dates that contribute and ``max_wait_s`` the longest slot estimate.
    """
    rows = waits.withColumns({"day_no": day_of_week(F.col("date")), "day": day_name(F.col("date"))})
    out = rows.groupBy("office", "day_no", "day").agg(
        F.count(F.lit(1)).alias("slots"),
        F.countDistinct("date").alias("days"),
        F.avg("mean_wait_s").alias("mean_wait_s"),
        F.max("mean_wait_s").alias("max_wait_s"),
    )
    return out.select("office", "day_no", "day", "slots", "days", "mean_wait_s", "max_wait_s")


def office_wait_ranking(waits: DataFrame) -> DataFrame:
    """Offices ranked by their mean estimated wait, longest first."""
    per_queue_day = waits.groupBy("office", "queue_id", "date").agg(
        F.sum("mean_wait_s").alias("wait_sum"), F.count("mean_wait_s").alias("wait_n")
    )
    out = per_queue_day.groupBy("office").agg(
        (F.sum("wait_sum") / F.sum("wait_n")).alias("mean_wait_s"), F.count(F.lit(1)).alias("queue_days")
    )
    # One row per office here.
    w = Window.orderBy(F.col("mean_wait_s").desc_nulls_last(), F.col("office").asc_nulls_last())
    return out.withColumn("rank_desc", F.row_number().over(w).cast("int"))


def approx_wait_quantiles(waits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the ``n`` known slot estimates per office, from mergeable sketches."""
    out = waits.groupBy("office").agg(
        F.count("mean_wait_s").alias("n"), F.percentile_approx("mean_wait_s", [0.5, 0.9], accuracy).alias("q")
    )
    return out.select("office", "n", F.col("q")[0].alias("p50_wait_s"), F.col("q")[1].alias("p90_wait_s"))


def end_of_day_backlog(df: DataFrame) -> DataFrame:
    """People still waiting at each queue-day's last staffed snapshot."""
    states = number_states(df).filter(_staffed())
    last = states.groupBy(*QUEUE_DAY).agg(
        F.max_by(F.struct("time_s", "queue_length", "served"), F.col("last_slot")).alias("s")
    )
    return last.select(
        *QUEUE_DAY, F.col("s.time_s").alias("last_time_s"), F.col("s.queue_length").alias("backlog"),
        F.col("s.served").alias("served"),
    )


def arrivals_by_hour(df: DataFrame) -> DataFrame:
    """Tickets issued per queue, date and hour, and the hourly arrival rate."""
    groups = _slot_groups(_annotated_states(df, TIME_ORDER))
    arrivals = F.col("end_issued") - F.col("start_issued")
    groups = groups.filter(arrivals >= 0).withColumns(
        {"arrivals": arrivals, "hour": F.floor(F.col("start_time_s") / 3600).cast("int")}
    )
    out = groups.groupBy(*QUEUE_DAY, "hour").agg(
        F.sum(F.col("arrivals") * F.col("weight")).alias("arrivals"),
        F.sum((F.col("end_time_s") - F.col("start_time_s")) * F.col("weight")).cast("long").alias("covered_s"),
    )
    rate = F.when(F.col("covered_s") != 0, F.col("arrivals") * 3600 / F.col("covered_s"))
    return out.withColumn("rate_per_hour", rate)


def served_per_counter_hour(df: DataFrame) -> DataFrame:
    """People served per staffed counter-hour in each queue-day."""
    groups = _slot_groups(_annotated_states(df, TIME_ORDER))
    served = F.col("end_served") - F.col("start_served")
    groups = groups.filter(served >= 0)
    counter_s = F.col("open_counters") * (F.col("end_time_s") - F.col("start_time_s"))
    out = groups.groupBy(*QUEUE_DAY).agg(
        F.sum(served * F.col("weight")).alias("served"),
        F.sum(counter_s * F.col("weight") / 3600.0).alias("counter_hours"),
    )
    ratio = F.when(F.col("counter_hours") != 0, F.col("served") / F.col("counter_hours"))
    return out.withColumn("served_per_counter_hour", ratio)


def counter_resets(df: DataFrame) -> DataFrame:
    """Snapshots whose served counter is lower than that of the previous snapshot of the queue-day."""
    ticket = F.col("current_ticket")
    df = df.withColumn("blank", ticket.isNull() | (ticket == ""))
    states = number_states(df, extra=("blank",))
    prev = F.lag("served").over(queue_day_window().orderBy("first_slot"))
    states = states.withColumn("prev_served", prev)
    resets = states.filter(F.col("served") < F.col("prev_served"))
    return resets.select(*QUEUE_DAY, F.col("first_slot").alias("slot"), "time_s", "prev_served", "served", "blank")


def snapshot_gaps(df: DataFrame, max_gap_s: int = 900) -> DataFrame:
    """Silences longer than ``max_gap_s`` between consecutive staffed snapshots of a queue-day."""
    states = number_states(df).filter(_staffed() & F.col("time_s").isNotNull())
    w = queue_day_window().orderBy("first_slot")
    states = states.withColumns({"end_time_s": F.lead("time_s").over(w), "next_first": F.lead("first_slot").over(w)})
    gaps = states.filter(F.col("end_time_s") - F.col("time_s") > max_gap_s)
    return gaps.select(
        *QUEUE_DAY, F.col("last_slot").alias("slot"), F.col("time_s").alias("start_time_s"), "end_time_s",
        (F.col("end_time_s") - F.col("time_s")).cast("int").alias("gap_s"),
    )


def poll_cadence_by_office(df: DataFrame) -> DataFrame:
    """Widths between consecutive snapshots of each queue-day, summarised per office.

    The exact lower median comes from a histogram of widths per office
    (partial aggregates), so no office's widths are ever gathered in one place.
    """
    states = number_states(df).filter(F.col("time_s").isNotNull())
    w = queue_day_window().orderBy("first_slot")
    states = states.withColumn("next_time", F.lead("time_s").over(w))
    widths = states.select(
        "office",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("width"), (F.col("copies") - 1).alias("n")),
                F.struct((F.col("next_time") - F.col("time_s")).alias("width"), F.lit(1).cast("long").alias("n")),
            )
        ),
    ).filter(F.col("width").isNotNull() & (F.col("n") > 0))
    hist = widths.groupBy("office", "width").agg(F.sum("n").alias("n"))
    per_office = Window.partitionBy("office")
    hist = hist.withColumns(
        {
            "pairs": F.sum("n").over(per_office),
            "upto": F.sum("n").over(per_office.orderBy("width").rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    median_rank = F.ceil(F.col("pairs") / 2)
    return hist.groupBy("office").agg(
        F.first("pairs").cast("long").alias("pairs"),
        F.sum(F.when(F.col("width") == 0, F.col("n")).otherwise(0)).cast("long").alias("zero_width"),
        F.min(F.when(F.col("upto") >= median_rank, F.col("width"))).cast("int").alias("median_width_s"),
        F.max("width").cast("int").alias("max_width_s"),
    )
