"""Timelines, crowded spells, typical days and lasting shifts against plain computations."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from queuelens.operators.numbering import number_snapshots
from queuelens.plans import episodes, jobs
from snapshot_rows import enriched, row

poll = st.tuples(
    st.integers(0, 80).map(lambda k: 28500 + 60 * k), st.integers(0, 3), st.sampled_from([None, -1, 0, 20, 60, 90]), st.sampled_from([None, -1, 0, 2]), st.integers(1, 2)
)


def _rows(polls):
    clock = lambda t: f"{t // 3600}:{t % 3600 // 60:02d}"
    rows = [row(clock(t), f"A{s:03d}", q, c, queue_id=i) for t, s, q, c, i in polls + polls[:1]]
    return rows + [row("24:00", "A9", 70, 1)]


def _numbered(df):
    rows = defaultdict(list)
    for r in sorted(number_snapshots(df).collect(), key=lambda r: r.slot):
        rows[r.queue_id].append(r)
    return rows


@settings(max_examples=10, deadline=None)
@given(st.lists(poll, min_size=1, max_size=14))
def test_timeline_matches_looking_up_each_tick(spark, polls):
    df = enriched(spark, _rows(polls))
    expected, numbered = [], _numbered(df)
    for tick in range(0, 86400, 600):
        latest = []
        for rows in numbered.values():
            before = [r for r in rows if r.time_s is not None and r.time_s <= tick]
            if before and tick - before[-1].time_s <= 900:
                latest.append(before[-1])
        if latest:
            total = lambda name: sum(known) if (known := [r[name] for r in latest if (r[name] or 0) >= 0 and r[name] is not None]) else None
            expected.append((tick, len(latest), total("queue_length"), total("open_counters")))
    found = episodes.office_waiting_timeline(df).collect()
    assert sorted(tuple(r)[2:] for r in found) == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(poll, min_size=1, max_size=14))
def test_episodes_match_a_walk_over_rows(spark, polls):
    df = enriched(spark, _rows(polls))
    expected = []
    for queue, rows in _numbered(df).items():
        rows = [r for r in rows if r.time_s is not None and r.queue_length is not None]
        for over, spell in itertools.groupby(enumerate(rows), key=lambda x: x[1].queue_length > 50):
            if over:
                spell = list(spell)
                after = spell[-1][0] + 1
                spell = [r for _, r in spell]
                counters = [r.open_counters for r in spell if r.open_counters is not None]
                cleared = rows[after].time_s if after < len(rows) else None
                expected.append((queue, spell[0].slot, spell[0].time_s, spell[-1].time_s, cleared, max(r.queue_length for r in spell), max(counters, default=None)))
    found = [(r.queue_id, *tuple(r)[3:]) for r in episodes.congestion_episodes(df).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_typical_days_are_tight(spark, data_root):
    found = jobs.cluster_day_profiles(spark, os.path.join(data_root, "sf0.01")).toPandas()
    profiles, cluster = np.stack(found["profile"]), found["cluster"].to_numpy()
    assert np.allclose(profiles.sum(axis=1), 1) and set(cluster) <= set(range(4))
    centres = np.stack([profiles[cluster == c].mean(axis=0) for c in sorted(set(cluster))])
    distances = np.square(profiles[:, None] - centres).sum(axis=2)
    own = distances[np.arange(len(cluster)), np.searchsorted(sorted(set(cluster)), cluster)]
    assert (own <= distances.min(axis=1) + 1e-12).mean() >= 0.99
    assert own.sum() <= 0.85 * np.square(profiles - profiles.mean(axis=0)).sum()


def _cheapest(loads, min_days, penalty):
    """Every split into levels, the cheapest first."""
    n, noise = len(loads), np.square(np.diff(loads)).mean() / 2 if len(loads) > 1 else 0.0
    splits = []
    for shifts in range(n // min_days or 1):
        for begins in itertools.combinations(range(1, n), shifts):
            cuts = [0, *begins, n]
            if shifts == 0 or min(np.diff(cuts)) >= min_days:
                spread = sum(np.square(loads[a:b] - loads[a:b].mean()).sum() for a, b in zip(cuts, cuts[1:]))
                splits.append((round(spread + penalty * noise * shifts, 7), shifts, cuts[:-1]))
    return min(splits)[2]


def test_levels_are_the_cheapest_split():
    rng = random.Random(3)
    for _ in range(150):
        loads = np.array([rng.choice([0, 1, 1, 5, 9]) + (12 if k > 6 else 0) * rng.randint(0, 1) for k in range(rng.randint(1, 13))], float)
        assert episodes.levels_of(loads, 3, 2.0) == _cheapest(loads, 3, 2.0), loads


def test_planted_shift_is_found_and_steady_queues_have_none(spark):
    rows = []
    for day in range(1, 25):
        for queue, length in ((1, 20 + day % 3), (2, (20 if day < 13 else 60) + day % 3)):
            rows += [row("08:00", "A001", length, 1, date=f"2025-03-{day:02d}", queue_id=queue)] * 2
    found = sorted(episodes.queue_level_shifts(enriched(spark, rows)).collect())
    assert [(r.queue_id, r.level, r.from_date.day, r.to_date.day, r.days) for r in found] == [(1, 1, 1, 24, 24), (2, 1, 1, 12, 12), (2, 2, 13, 24, 12)]
    assert found[0].change is None and found[1].change is None and found[2].change == pytest.approx(40)


@pytest.mark.parametrize(
    "job", [episodes.office_waiting_timeline, episodes.congestion_episodes, episodes.cluster_day_profiles, episodes.queue_level_shifts]
)
def test_empty_table(spark, job):
    assert job(enriched(spark, [])).count() == 0
