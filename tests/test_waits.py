import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from queuelens.operators.numbering import number_snapshots
from queuelens.plans import waits
from snapshot_rows import G1, enriched, row


def _waits(df):
    return sorted((r.mid_s, r.width_s, r.mean_wait_s) for r in df.collect())


def test_worked_example(spark):
    assert _waits(waits.wait_time_by_slot(enriched(spark, G1))) == [
        (29100.0, 600, 1250.0), (29700.0, 600, 1800.0), (31050.0, 900, 450.0), (31950.0, 900, 0.0),
    ]


def test_counter_drop_from_blank_ticket(spark):
    rows = G1[:-1] + [row("09:00", "", 0, 0)]
    assert _waits(waits.wait_time_by_slot(enriched(spark, rows))) == [
        (29100.0, 600, 1650.0), (29700.0, 600, 1800.0), (31050.0, 900, 0.0),
    ]


def test_negative_wait_floored(spark):
    rows = [row("08:00", "A1", 0, 1), row("08:10", "A2", 0, 1), row("08:20", "A2", 3, 1), row("08:30", "A6", 0, 1)]
    assert _waits(waits.wait_time_by_slot(enriched(spark, rows))) == [
        (29100.0, 600, 1200.0), (29700.0, 600, 300.0), (30300.0, 600, 0.0),
    ]


def test_exact_match_is_missed(spark):
    rows = [row("08:00", "A1", 0, 1), row("08:10", "A1", 3, 1), row("08:20", "A4", 0, 1)]
    df = enriched(spark, rows)
    assert [r.verdict for r in waits.queue_day_eligibility(df).collect()] == ["ok"]
    assert waits.wait_time_by_slot(df).count() == 0


def test_shared_letter(spark):
    rows = G1 + [row("08:00", "A000", 0, 0, queue_id=2), row("08:10", "A020", 0, 0, queue_id=2)]
    df = enriched(spark, rows)
    assert _waits(waits.wait_time_by_slot(df).filter("queue_id = 1")) == _waits(waits.wait_time_by_slot(enriched(spark, G1)))
    assert _waits(waits.wait_time_by_slot_letter(df).filter("queue_id = 1")) == [
        (29100.0, 600, 1293.75), (29700.0, 600, 1200.0), (31050.0, 900, 300.0), (31950.0, 900, 0.0),
    ]


@pytest.mark.parametrize(
    "lengths, tickets, verdict",
    [
        ([0, 0], ["A1", "A2"], "no_queue"),
        ([0, 0], ["A0", "A0"], "no_queue"),
        ([0, None], ["A1", "A2"], "unknown"),
        ([1, 2], ["A0", ""], "none_served"),
        ([3, None], ["A1", "A2"], "ok"),
    ],
)
def test_eligibility(spark, lengths, tickets, verdict):
    rows = [row(f"08:0{i}", t, q, 1) for i, (q, t) in enumerate(zip(lengths, tickets))]
    assert [r.verdict for r in waits.queue_day_eligibility(enriched(spark, rows)).collect()] == [verdict]


def test_no_staffed_rows_means_no_queue(spark):
    rows = [row("08:00", "A1", 5, 0), row("08:10", "A2", 5, 0)]
    assert [r.verdict for r in waits.queue_day_eligibility(enriched(spark, rows)).collect()] == ["no_queue"]


def test_repeated_rows_give_zero_width_slots(spark):
    rows = [row("08:00", "A1", 1, 1), row("08:00", "A1", 1, 1), row("08:10", "A2", 1, 1)]
    slots = waits.service_slots(enriched(spark, rows)).collect()
    assert sorted((s.slot, s.end_time_s - s.start_time_s) for s in slots) == [(1, 0), (2, 600)]
    numbered = number_snapshots(enriched(spark, rows)).collect()
    assert sorted((r.slot, r.next_slot) for r in numbered) == [(1, 2), (2, 3), (3, None)]


def test_unknown_pair_waits_make_the_mean_unknown(spark):
    df = enriched(spark, [*G1[:5], row("xx", "A010", 0, 1)])
    found = waits.wait_time_by_slot(df)
    assert {r.mid_s: r.mean_wait_s for r in found.collect()} == {29100.0: 1250.0, 29700.0: None, 31050.0: None, None: None}
    assert [(r.n, r.p50_wait_s) for r in waits.approx_wait_quantiles(found).collect()] == [(1, 1250.0)]


def brute_force_waits(rows):
    """Plain reading of the estimate: number rows, link to the next row, compare every pair."""
    order = sorted(rows, key=lambda r: (r["t"], r["s"], r["q"], r["c"]))
    staffed = [r for r in order if r["c"] > 0]
    if all(r["q"] == 0 for r in staffed) or all(r["s"] == 0 for r in staffed):
        return []
    slots = []
    for i, r in enumerate(order[:-1]):
        if r["c"] > 0:
            n = order[i + 1]
            slots.append((r["s"] + r["q"], n["s"] + n["q"], r["s"], n["s"], r["t"], n["t"]))
    out = {}
    for a, b, _s, _e, t0, t1 in slots:
        for _a, _b, s, e, u0, u1 in slots:
            if a < b and ((a < s and e < b) or (s <= b < e) or (s < a <= e)):
                wait = max((u0 + u1) / 2 - (t0 + t1) / 2, 0.0)
                out.setdefault(((t0 + t1) / 2, t1 - t0), []).append(wait)
    return sorted((m, w, round(sum(v) / len(v), 6)) for (m, w), v in out.items())


poll = st.fixed_dictionaries(
    {"t": st.integers(0, 12).map(lambda k: 28800 + 300 * k), "s": st.integers(0, 9), "q": st.integers(0, 5),
     "c": st.sampled_from([0, 1, 2])}
)


@settings(max_examples=25, deadline=None)
@given(st.lists(poll, min_size=1, max_size=14))
def test_matches_brute_force(spark, polls):
    polls = polls + random.Random(len(polls)).sample(polls, min(3, len(polls)))  # repeated rows too
    rows = [row(f"{p['t'] // 3600}:{p['t'] % 3600 // 60:02d}", f"A{p['s']:03d}", p["q"], p["c"]) for p in polls]
    got = [(m, w, round(v, 6)) for m, w, v in _waits(waits.wait_time_by_slot(enriched(spark, rows)))]
    assert got == brute_force_waits(polls)


def test_row_order_and_partitioning_do_not_matter(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from queuelens.plans import jobs
    from queuelens.sources.snapshots import enrich_snapshots

    tables_dir = os.path.join(data_root, "odd")
    raw = jobs.snapshots(spark, tables_dir)
    shuffled = raw.orderBy(F.rand(11)).repartition(5)
    for run in (waits.wait_time_by_slot, number_snapshots):
        a = sorted(map(tuple, run(enrich_snapshots(raw)).collect()), key=str)
        b = sorted(map(tuple, run(enrich_snapshots(shuffled)).collect()), key=str)
        assert a == b
