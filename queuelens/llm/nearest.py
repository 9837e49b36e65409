"""Exact search for the vectors with the highest inner product, by KD-trees.

Components are turned into whole numbers, ``floor(64 * x)``.  The vectors are
dealt into shards, and each shard is a KD-tree: median splits along the widest
side down to small leaves, each with a tight bounding box.  Queries are packed
into blocks, and each block meets the shards one after the other.  In a shard, a
query visits leaves best-first by the highest score their box allows, and stops
when that is below its k-th score so far, which it carries on to the next shard.

Vectors that are null, or hold null or non-finite components, take no part.  Rows
with one id count as one vector, the smallest by components.  Vectors of different
lengths never meet.  Scores are exact while they stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.stored import stored

SCALE = 64
SHARD_VECTORS = 8192
LEAF_VECTORS = 256
BLOCK_QUERIES = 2048


def build_tree(points: np.ndarray, leaf: int = LEAF_VECTORS) -> tuple[np.ndarray, np.ndarray]:
    """Order of the points by leaf, and the first place of each leaf."""
    order, firsts, open_parts = np.arange(len(points)), [], [(0, len(points))]
    while open_parts:
        start, end = open_parts.pop()
        part = order[start:end]
        sides = np.ptp(points[part], axis=0) if end - start > leaf else np.zeros(1)
        if not sides.size or not sides.max():
            firsts += range(start, end, leaf)
            continue
        half = (end - start) // 2
        order[start:end] = part[np.argpartition(points[part, sides.argmax()], half)]
        open_parts += [(start + half, end), (start, start + half)]
    return order, np.array(firsts, np.int64)


class BestScores:
    """The ``k`` best (score, smaller id first) candidates of each query so far."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.query, self.score, self.ids = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.least = np.full(n_queries, -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.ids, ids)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        self.place = np.arange(len(query)) - np.searchsorted(query, query)
        best = self.place < self.k
        self.query, self.score, self.ids, self.place = query[best], score[order][best], ids[order][best], self.place[best]
        last = self.place == self.k - 1
        self.least[self.query[last]] = self.score[last]


def search_tree(
    queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, firsts: np.ndarray, best: BestScores
) -> None:
    """Improve ``best`` by one shard, whose points are in the order of its leaves."""
    low, high = np.minimum.reduceat(points, firsts), np.maximum.reduceat(points, firsts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    ends = np.append(firsts[1:], len(points))
    going = np.arange(len(queries))
    for turn in range(len(firsts)):
        leaves = order[going, turn]
        near = bounds[going, leaves] >= best.least[going]
        going, leaves = going[near], leaves[near]
        if not len(going):
            return
        found = []
        for leaf in np.unique(leaves):
            asking, span = going[leaves == leaf], slice(firsts[leaf], ends[leaf])
            scores = queries[asking] @ points[span].T
            good = (scores >= best.least[asking, None]) & (ids[span] != query_ids[asking, None])
            row, column = np.nonzero(good)
            found.append((asking[row], scores[row, column], ids[span][column]))
        best.add(*(np.concatenate(x) for x in zip(*found)))


PACKED = ["dim", "part", "kind", "ids", "points", "firsts"]


def _packed(vectors: DataFrame, group: Column, with_tree: bool) -> DataFrame:
    """One row for each dimension and group: ids, components and, for shards, the tree's leaves."""

    def pack(table: pa.Table) -> pa.Table:
        dim = table.column("dim")[0].as_py()
        values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        points = np.floor(SCALE * values.astype(np.float64)).reshape(-1, dim)
        ids = table.column("vec_id").to_numpy()
        order, firsts = build_tree(points) if with_tree else (np.argsort(ids), np.zeros(1, np.int64))
        kind = "int16" if not points.size or np.abs(points).max() < 1 << 15 else "float64"
        cells = [ids[order].tobytes(), points[order].astype(kind).tobytes(), firsts.tobytes()]
        return pa.Table.from_arrays([table.column("dim")[:1], table.column("part")[:1], [kind], *([c] for c in cells)], PACKED)

    grouped = vectors.withColumn("part", group.cast("int")).groupBy("dim", "part")
    return grouped.applyInArrow(pack, "dim int, part int, kind string, ids binary, points binary, firsts binary")


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each vector that ``is_query`` marks, its ``k`` best others: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).filter(sound & F.col("vec_id").isNotNull())
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("dim", F.size("vector")).filter("dim > 0")
    rows = stored(rows, "nearest")
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if(is_query)).first()
    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(-(-n_queries // BLOCK_QUERIES), min(2 * parallel, -(-n_queries // 64)), 1)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    shards = _packed(rows, dealt(max(-(-n_rows // SHARD_VECTORS), 1)), True)
    blocks = _packed(rows.filter(is_query), dealt(n_blocks), False)
    blocks = blocks.select("dim", F.col("part").alias("block"), *[F.col(c).alias(f"query_{c}") for c in ("kind", "ids", "points")])

    def search(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = None, None
        for table in tables:
            for row in (table.slice(i, 1).to_pylist()[0] for i in range(table.num_rows)):
                if (row["dim"], row["block"]) != block:
                    if best is not None:
                        yield _ranked(best, query_ids)
                    block = row["dim"], row["block"]
                    query_ids, queries = _unpacked(row, "query_")
                    best = BestScores(len(query_ids), k)
                ids, points = _unpacked(row, "")
                search_tree(queries, query_ids, points, ids, np.frombuffer(row["firsts"], np.int64), best)
        if best is not None:
            yield _ranked(best, query_ids)

    meeting = blocks.join(shards, "dim").repartition(n_blocks, "dim", "block").sortWithinPartitions("dim", "block", "part")
    return meeting.mapInArrow(search, "query_id long, rank int, vec_id long, score long")


def _unpacked(row: dict, prefix: str) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer(row[f"{prefix}points"], row[f"{prefix}kind"]).astype(np.float64)
    return np.frombuffer(row[f"{prefix}ids"], np.int64), points.reshape(-1, row["dim"])


def _ranked(best: BestScores, query_ids: np.ndarray) -> pa.RecordBatch:
    places = best.place if len(best.query) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_pydict(
        {
            "query_id": query_ids[best.query],
            "rank": (places + 1).astype(np.int32),
            "vec_id": best.ids,
            "score": best.score.astype(np.int64),
        }
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every stored vector whose id is divisible by 20."""
    return top_scores(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
