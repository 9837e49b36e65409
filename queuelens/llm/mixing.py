"""Mix sources to target weights by fitting a word budget per source.

Each source gets a share of the total budget by its weight, at most twice its own
words; what a source cannot use is shared again among the others.  A source takes
every document once for each whole time its target covers all its words, and for
the rest of the target a subset: documents are counted by exact length, each
length gives its proportional number, and a bounded knapsack over the lengths left
fills the remaining budget to the word where that is possible.  Which documents of
a length are taken follows a seeded hash of their id.

The fit reads one count per source and length, and documents of one length are
ranked in 64 salted parts, so neither a hot source nor a hot length gathers in one
task.  Null and empty texts have no words and take no budget.  A null source is a
source of its own.  Repeated rows are separate documents.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.llm.stored import stored

#: The knapsack settles the last words of a budget: up to this many, or twice the longest document that fits.
KNAPSACK_WORDS = 1 << 16
SALTS = 64


def source_targets(sizes: list[int], weights: list[float], budget: float, max_repeat: float = 2.0) -> list[float]:
    """Share ``budget`` by weight with no target above ``max_repeat`` times its source's size."""
    targets, open_sources = [0.0] * len(sizes), set(range(len(sizes)))
    while open_sources:
        total = sum(weights[k] for k in open_sources)
        share = {k: budget * weights[k] / total for k in open_sources}
        full = {k for k in open_sources if share[k] >= max_repeat * sizes[k]}
        for k in full or open_sources:
            targets[k] = float(max_repeat * sizes[k]) if full else share[k]
            budget -= targets[k]
        open_sources -= full or open_sources
    return targets


def fit_budget(counts: dict[int, int], budget: int, seed: int) -> dict[int, int]:
    """How many documents of each length to take so that their words come as near ``budget`` as possible from below."""
    total = sum(length * n for length, n in counts.items())
    if budget >= total:
        return dict(counts)
    taken = {length: n * budget // total for length, n in counts.items()}
    left = budget - sum(length * n for length, n in taken.items())
    last = max(KNAPSACK_WORDS, 2 * max((x for x, n in counts.items() if taken[x] < n and x <= left), default=0))
    lengths = sorted(counts)
    random.Random(seed).shuffle(lengths)
    for length in lengths:
        more = min(counts[length] - taken[length], max(0, left - last // 2) // length, 1 + counts[length] // 8)
        taken[length] += more
        left -= more * length
    for length in lengths if left > last else ():
        more = min(counts[length] - taken[length], (left - last // 2) // length)
        taken[length] += max(0, more)
        left -= max(0, more) * length
    for length, n in _knapsack({x: counts[x] - taken[x] for x in lengths}, left).items():
        taken[length] += n
    return taken


def _knapsack(counts: dict[int, int], budget: int) -> dict[int, int]:
    """Bounded knapsack: counts whose total length is the largest reachable one up to ``budget``.

    ``reached[b]`` says that ``b`` words can be made, ``added_by[b]`` by which step first.
    Copies of a length enter in powers of two.
    """
    reached, added_by, steps = np.zeros(budget + 1, bool), np.zeros(budget + 1, np.int32), []
    reached[0] = True
    for length, n in counts.items():
        n, size = min(n, budget // length), 1
        while n > 0 and not reached[budget]:
            size = min(size, n)
            words = length * size
            added = np.flatnonzero(reached[:-words] & ~reached[words:]) + words
            reached[added], added_by[added] = True, len(steps)
            steps.append((length, size))
            n, size = n - size, size * 2
    at, taken = int(np.flatnonzero(reached)[-1]), {}
    while at:
        length, size = steps[added_by[at]]
        taken[length] = taken.get(length, 0) + size
        at -= length * size
    return taken


def mix_sources(documents: DataFrame, weights: Iterable[float], budget_share: float = 1.5, seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    Sources in the order of their names, null last, get ``weights`` in turn,
    repeating.  Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words) and ``times``.
    """
    spark, weights = documents.sparkSession, list(weights)
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SALTS)).cast("int").alias("salt"),
    )
    rows = stored(rows, "mixing")
    cells = stored(rows.groupBy("source", "size", "salt").agg(F.count("*").alias("n")), "mixing")

    sources = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()
    sources = sorted(sources, key=lambda s: (s[0] is None, (s[0] or "").encode()))
    sizes = [s[1] for s in sources]
    targets = source_targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], budget_share * sum(sizes))
    plan = spark.createDataFrame(
        [(s[0], s[1], t) for s, t in zip(sources, targets)], "source string, source_size long, target double"
    )

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        size, target = int(lengths["source_size"].iloc[0]), round(lengths["target"].iloc[0])
        whole, rest = divmod(target, size)
        chosen = fit_budget(dict(zip(lengths["size"].tolist(), lengths["n"].tolist())), rest, seed)
        return lengths[["source", "size"]].assign(whole=whole, extra=[chosen[x] for x in lengths["size"].tolist()])

    same_source = F.col("a.source").eqNullSafe(F.col("b.source"))
    lengths = cells.filter("size > 0").groupBy("source", "size").agg(F.sum("n").alias("n")).alias("a")
    lengths = lengths.join(F.broadcast(plan.alias("b")), same_source).select("a.*", "source_size", "target")
    chosen = lengths.groupBy("source").applyInPandas(fit, "source string, size long, whole long, extra long")

    earlier = Window.partitionBy("source", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("a")
    cells = cells.join(chosen.alias("b"), same_source & (F.col("a.size") == F.col("b.size")))
    cells = cells.select("a.source", "a.size", "a.salt", "whole", (F.col("extra") - F.col("before")).alias("extra"))

    order = Window.partitionBy("source", "size", "salt").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    ranked = rows.withColumn("place", F.row_number().over(order)).alias("a")
    ranked = ranked.join(
        cells.alias("b"),
        same_source & (F.col("a.size") == F.col("b.size")) & (F.col("a.salt") == F.col("b.salt")),
        "left",
    ).select("a.*", F.coalesce(F.col("whole") + (F.col("place") <= F.col("extra")).cast("long"), F.lit(0)).alias("times"))
    return (
        ranked.alias("a")
        .join(F.broadcast(plan.alias("b")), same_source)
        .select("doc_id", "a.source", "size", "source_size", "target", "times")
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes of each document, with source weights 3, 1, 2."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), (3, 1, 2))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def repeat_documents(documents: DataFrame, weights: Iterable[float], budget_share: float = 1.5) -> DataFrame:
    """The documents with all their columns, each as often as the mix takes it.

    Documents without words take no budget and stay once.  Rows that share an id are
    taken as often as the most taken of them; a row without an id goes by its source and text.
    """
    mixed_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit("no id"), "source", "text"))
    times = mix_sources(documents.withColumn("doc_id", mixed_id), weights, budget_share)
    times = times.groupBy(F.col("doc_id").alias("mixed_id")).agg(
        F.max(F.when(F.col("size") > 0, F.col("times")).otherwise(1)).alias("mixed_times")
    )
    rows = documents.select(F.struct(*documents.columns).alias("row"), mixed_id.alias("mixed_id"))
    rows = rows.join(times, "mixed_id").filter("mixed_times > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("mixed_times").cast("int")))).select("row.*")
