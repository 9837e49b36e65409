"""Connected groups against a plain search over made-up links."""

import random

import pytest

from queuelens.llm import groups, near_duplicates


def _plain_groups(links):
    """The set of groups, each a frozen set of nodes."""
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found, seen = set(), set()
    for start in near:
        group, todo = set(), [start]
        while todo:
            if (node := todo.pop()) not in group:
                group.add(node)
                todo += near[node]
        if start not in seen:
            found.add(frozenset(group))
            seen |= group
    return found


CHAIN = [(k, k + 1) for k in range(400)]
STAR = [(-5, k) for k in range(1000, 1200)]
PAIRS = [(random.Random(k).randint(5000, 5300), random.Random(-k).randint(5000, 5300)) for k in range(1, 120)]


@pytest.mark.parametrize("links", [CHAIN + STAR + PAIRS + [(7, 7), (9000, 9000), (1, 0)], []])
def test_groups_match_a_plain_search(spark, links, monkeypatch):
    writes = []
    monkeypatch.setattr(groups, "stored", lambda df, job, write=groups.stored: writes.append(job) or write(df, job))
    found = {}
    for node, root in groups.linked_groups(spark.createDataFrame(links, "a long, b long")).collect():
        found.setdefault(root, set()).add(node)
    assert set(map(frozenset, found.values())) == _plain_groups(links)
    assert all(root in nodes for root, nodes in found.items())
    assert len(writes) <= 2 + 2 * 20  # a chain of 400 takes few turns, not one for each link


def test_one_copy_of_a_repeated_row_stays(spark):
    rows = [(1, "a b c d e f", "x")] * 3 + [(2, "a b c d e f", "y"), (None, "g", "z"), (None, "g", "z")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b c d e f", "x"), (None, "g", "z"), (None, "g", "z")]
