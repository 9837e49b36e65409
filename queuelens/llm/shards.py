"""Shards of near-equal bytes that keep equal texts together.

Texts are ordered by a hash, so each shard is a fair mix of the corpus, and the
order is cut into a fixed number of hash buckets.  A bucket holds every copy of
its texts and is never split.  The smallest shard capacity for which the buckets,
taken in order, fit into the wanted number of shards is found by binary search
with a greedy check, and the order is cut where that check starts a new shard.
The search sees one number per bucket, however large the corpus.

Places within a shard come from counts per bucket and salt, so a text that makes
up a third of the corpus is numbered by many tasks.

A null text has no bytes and shares one bucket with other nulls; an empty table
gives an empty result; repeated rows each get a place of their own.  Only
``doc_id`` and ``text`` are read, so other columns cannot clash.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.llm.stored import stored

#: Bytes that a document takes besides its text.
ROW_BYTES = 8


def smallest_capacity(sizes: list[int], n_shards: int) -> tuple[int, list[int]]:
    """Least capacity for which ``sizes``, in order, fit ``n_shards`` shards, and each shard's first index."""
    before = [0, *accumulate(sizes)]

    def cuts(capacity: int) -> list[int]:
        firsts, at = [], 0
        while at < len(sizes) and len(firsts) <= n_shards:
            firsts.append(at)
            at = bisect_right(before, before[at] + capacity) - 1
        return firsts

    low, high = max([0, *sizes, -(-before[-1] // n_shards)]), before[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if len(cuts(middle)) <= n_shards else (middle + 1, high)
    return low, cuts(low)


def assign_shards(documents: DataFrame, n_shards: int, n_buckets: int = 1 << 16, n_salts: int = 64) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (gapless from 0) of every document."""
    text = F.col("text").cast("binary")
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("text"), F.lit(n_buckets)).cast("int").alias("bucket"),
        F.pmod(F.xxhash64("doc_id"), F.lit(n_salts)).cast("int").alias("salt"),
    )
    rows = stored(rows, "shards")
    cells = rows.groupBy("bucket", "salt").agg(F.count("*").alias("n_rows"), F.sum("size").alias("bytes"))
    buckets = cells.groupBy("bucket").agg(F.sum("bytes").alias("bytes")).collect()
    sizes = [0] * n_buckets
    for bucket, size in buckets:
        sizes[bucket] = size
    _, firsts = smallest_capacity(sizes, n_shards)
    shard = sum((F.col("bucket") >= first).cast("int") for first in firsts[1:]) + F.lit(0)

    order = Window.partitionBy("shard").orderBy("bucket", "salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.withColumn("shard", shard)
    offsets = offsets.select("bucket", "salt", "shard", F.coalesce(F.sum("n_rows").over(order), F.lit(0)).alias("offset"))
    within = Window.partitionBy("bucket", "salt").orderBy("doc_id", "text_crc32", "size")
    placed = rows.withColumn("place", F.row_number().over(within) - 1).join(offsets, ["bucket", "salt"])
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents in 24 shards of near-equal bytes."""
    shards = assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), 24)
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
