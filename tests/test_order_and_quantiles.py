"""Jobs whose result is not one fixed table: a preview that may pick among ties, approximate quantiles,
and the wait estimate in stored file order.  Each is checked against a plain computation."""

import math
import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from queuelens.plans import jobs, waits
from queuelens.sources.snapshots import SNAPSHOT_SCHEMA, enrich_snapshots
from snapshot_rows import row


def _nulls_last(values):
    return tuple((v is None, v) for v in values)


PREVIEW_ORDER = ("date", "time_s", "office", "queue_id", "fetched_at")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_preview_takes_the_first_rows_in_time_order(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    every = jobs.enriched(spark, tables_dir).collect()
    got = jobs.snapshot_preview(spark, tables_dir).collect()
    key = lambda r: _nulls_last([r[c] for c in PREVIEW_ORDER])
    ranked = sorted(every, key=key)
    assert len(got) == min(6, len(every))
    cut = key(ranked[len(got) - 1])
    # Rows strictly before the last place are all there; the rest of the places go to rows tied with it.
    before = Counter(tuple(r) for r in ranked if key(r) < cut)
    assert before == Counter(tuple(r) for r in got if key(r) < cut)
    assert all(key(r) == cut for r in got if key(r) >= cut)
    assert not (Counter(tuple(r) for r in got) - Counter(tuple(r) for r in every))


def _within_rank_error(values, p, got, accuracy):
    """``got`` is an element whose rank range reaches the exact rank ceil(p * n), up to n / accuracy."""
    values = sorted(values)
    n = len(values)
    target = max(math.ceil(p * n), 1)
    slack = n / accuracy + 1
    lo = sum(v < got for v in values) + 1
    hi = sum(v <= got for v in values)
    return got in values and lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queue_length_quantiles_are_within_the_sketch_error(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    df = jobs.enriched(spark, tables_dir)
    active = df.filter("open_counters > 0 AND status = 1 AND queue_length IS NOT NULL AND queue_id IS NOT NULL")
    groups = {}
    for r in active.select("office", "queue_id", "queue_length").collect():
        groups.setdefault((r.office, r.queue_id), []).append(r.queue_length)
    got = jobs.approx_queue_length_quantiles(spark, tables_dir).collect()
    assert {(r.office, r.queue_id) for r in got} == set(groups)
    for r in got:
        values = groups[(r.office, r.queue_id)]
        assert r.n == len(values)
        assert _within_rank_error(values, 0.5, r.p50, 10000)
        assert _within_rank_error(values, 0.95, r.p95, 10000)


def test_wait_quantiles_are_within_the_sketch_error(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    slots = waits.wait_time_by_slot(jobs.enriched(spark, tables_dir)).collect()
    groups = {}
    for r in slots:
        groups.setdefault(r.office, []).append(r.mean_wait_s)
    got = jobs.approx_wait_quantiles(spark, tables_dir).collect()
    assert {r.office for r in got} == set(groups)
    for r in got:
        assert r.n == len(groups[r.office])
        assert _within_rank_error(groups[r.office], 0.5, r.p50_wait_s, 10000)
        assert _within_rank_error(groups[r.office], 0.9, r.p90_wait_s, 10000)


POSITIONED_SCHEMA = T.StructType(
    SNAPSHOT_SCHEMA.fields + [T.StructField("file_path", T.StringType()), T.StructField("row_index", T.LongType())]
)


def brute_force_file_order(polls):
    """The estimate with rows ordered by clock text, then file and position, every pair compared."""
    order = sorted(polls, key=lambda p: (p["text"], p["file"], p["index"]))
    staffed = [p for p in order if p["c"] > 0]
    if all(p["q"] == 0 for p in staffed) or all(p["s"] == 0 for p in staffed):
        return []
    slots = []
    for i, p in enumerate(order[:-1]):
        if p["c"] > 0:
            n = order[i + 1]
            slots.append((p["s"] + p["q"], n["s"] + n["q"], p["s"], n["s"], p["t"], n["t"]))
    out = {}
    for a, b, _s, _e, t0, t1 in slots:
        for _a, _b, s, e, u0, u1 in slots:
            if a < b and ((a < s and e < b) or (s <= b < e) or (s < a <= e)):
                wait = max((u0 + u1) / 2 - (t0 + t1) / 2, 0.0)
                out.setdefault(((t0 + t1) / 2, t1 - t0), []).append(wait)
    return sorted((m, w, round(sum(v) / len(v), 6)) for (m, w), v in out.items())


poll = st.fixed_dictionaries(
    {"k": st.integers(0, 8), "s": st.integers(0, 9), "q": st.integers(0, 5), "c": st.sampled_from([0, 1, 2])}
)


@settings(max_examples=20, deadline=None)
@given(st.lists(poll, min_size=1, max_size=12))
def test_file_order_estimate_matches_brute_force(spark, polls):
    rnd = random.Random(len(polls))
    rows, plain = [], []
    for i, p in enumerate(polls):
        t = 30600 + 1800 * p["k"]  # 08:30 to 12:30; hours before 10 are written unpadded
        text = f"{t // 3600}:{t % 3600 // 60:02d}"
        file, index = rnd.choice(["f1", "f2"]), i
        rows.append(row(text, f"A{p['s']:03d}", p["q"], p["c"]) + (file, index))
        plain.append({**p, "t": t, "text": text, "file": file, "index": index})
    raw = spark.createDataFrame(rows, POSITIONED_SCHEMA)
    got = waits.wait_time_by_slot_file_order(enrich_snapshots(raw, keep=("file_path", "row_index")))
    got = sorted((r.mid_s, r.width_s, round(r.mean_wait_s, 6)) for r in got.collect())
    assert got == brute_force_file_order(plain)
