"""Connected groups of linked items."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm.stored import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``); nodes joined by links share a root.

    In each turn every node moves to the first of itself and its neighbours, in an order
    drawn anew by hash, and the links between what is left are drawn again, until none is
    left.  A new order each turn leaves at most about three quarters of the nodes, on
    average, even of a long chain, so the turns grow with the logarithm of the largest
    group.  A node with very many links is reduced by partial aggregates and never gathered.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "linked_groups")
    turns = []
    while not links.isEmpty() or not turns:
        placed = lambda node: _placed(node, len(turns))
        both = links.union(links.select("b", "a"))
        moves = both.groupBy("a").agg(F.min(placed("b")).alias("first"))
        moves = stored(moves.select("a", F.least(placed("a"), "first")["node"].alias("to")), "linked_groups")
        turns.append(moves)
        for side in ("a", "b"):
            links = links.join(moves.select(F.col("a").alias(side), F.col("to").alias(f"to_{side}")), side)
        links = links.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        links = stored(links.filter("a <> b").distinct(), "linked_groups")
    return stored(reduce(_followed, reversed(turns)).withColumnsRenamed({"a": "node", "to": "root"}), "linked_groups")


def _placed(node: str, turn: int) -> Column:
    """A node with its place in a turn's order; the node itself settles ties."""
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), F.col(node).alias("node"))


def _followed(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """The moves of an earlier turn, carried on by those of all later turns."""
    later = later.select(F.col("a").alias("to"), F.col("to").alias("end"))
    return earlier.join(later, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
