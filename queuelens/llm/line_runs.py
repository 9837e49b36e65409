"""Delete repeated lines and runs of lines, found by prefix doubling over line ids.

Each document is a sequence of its lines with words.  As in building a suffix array,
every position is ranked by its first line, then by its first 2, 4, ... lines: the rank
of a position and the rank of the one where that run ends give the rank of twice the
length.  A rank is named by the first place in the corpus that holds those lines, so
the positions of one rank are a longest-common-prefix interval of that depth, and each
knows whether its run occurs earlier.  Positions alone in their interval drop out.

Runs of ``min_lines`` lines (a power of two) are deleted from every later place; the
first stays.  Doubling stops at that depth: a longer repeated run is made of
overlapping ones of this depth, so together they cover each maximal run, and deeper
ranks would delete the same lines.

A single line of at least ``min_words`` words is deleted from every later place too,
whatever its neighbours are; the first ranking finds it.  Shorter lines, which texts
share by chance, go only as part of a run.

Lines are compared byte for byte.  Lines without words belong to no run and stay.  A
null text has no lines and stays null.  Order is by ``doc_id``; rows repeated with id
and text count as one document and get the same result.  All columns of the documents
pass through.  Ranks are joined and aggregated, never gathered, so a line that a third
of all documents hold is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.stored import stored
from queuelens.llm.words import Words, split_words, text_buffer, text_slices, word_names


#: Words from which a line is deleted on its own.
MIN_WORDS = 5

#: Bytes of text handled at once; each takes about thirty bytes of memory meanwhile.
SLICE_BYTES = 1 << 20


def find_lines(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Spans of the lines that hold a word, newline excluded, the text each belongs to, and its number of words."""
    data, offsets = text_buffer(texts)
    newlines = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], newlines + 1]), kind="stable")
    ends = np.sort(np.concatenate([newlines, offsets[1:]]), kind="stable")
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(newlines, offsets)) + 1)
    n_words = np.diff(np.searchsorted(split_words(texts).starts, np.append(starts, len(data))))
    filled = n_words > 0
    text = text[filled]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    return Words(data, starts[filled], ends[filled], first), text, n_words[filled]


def _line_ids(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            lines, text, n_words = find_lines(part.column("text"))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id").take(pa.array(text)),
                    "doc": part.column("doc").take(pa.array(text)),
                    "line": (np.arange(len(text)) - lines.first[text]).astype(np.int32),
                    "content": word_names(lines).view(np.int64),
                    "alone": n_words >= min_words,
                }
            )


def _ranked(positions: DataFrame, keys: list[str]) -> DataFrame:
    """Positions that share ``keys`` with another, and the first place that holds them."""
    place = F.struct("doc_id", "doc", "line")
    shared = positions.groupBy(*keys).agg(F.min(place).alias("first"), F.max(place).alias("last"))
    # Stored first: Spark splits a hot rank over tasks only where the other side of the join is a plain table.
    shared = stored(shared.filter("first <> last").drop("last"), "line_runs")
    return positions.join(shared, keys).drop(*keys)


def repeated_lines(documents: DataFrame, min_lines: int = 2, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines that occur earlier, in a run of ``min_lines`` or with ``min_words`` words: the text's hash ``doc`` and its ``lines``.

    ``documents`` holds ``doc_id``, ``text`` and ``doc``, a hash of both.  Lines count those with words.
    """
    lines = documents.mapInArrow(
        lambda batches: _line_ids(batches, min_words), "doc_id long, doc long, line int, content long, alone boolean"
    )
    ranks, depth = stored(_ranked(stored(lines, "line_runs"), ["content"]), "line_runs"), 1
    later = F.col("first") != F.struct("doc_id", "doc", "line")
    single = ranks.filter(later & F.col("alone")).select("doc", "line")
    ranks = ranks.drop("alone")
    while depth < min_lines:
        ranks = stored(ranks, "line_runs") if depth > 1 else ranks
        ahead = ranks.select("doc", (F.col("line") - depth).alias("line"), F.col("first").alias("next")).distinct()
        ranks = _ranked(ranks.withColumnRenamed("first", "head").join(ahead, ["doc", "line"]), ["head", "next"])
        depth *= 2
    runs = ranks.filter(later).select("doc", F.explode(F.sequence("line", F.col("line") + (min_lines - 1))).alias("line"))
    return runs.union(single).groupBy("doc").agg(F.collect_set("line").alias("lines"))


def drop_repeated_runs(documents: DataFrame, min_lines: int = 2, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents, with ``text`` cut and two columns before their own: ``n_lines`` with words and ``n_deleted``.

    Columns after the first two are those of ``documents``, in order.
    """
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    doc = F.xxhash64(F.col("doc_id").cast("long"), "text")
    repeated = repeated_lines(ids.withColumn("doc", doc), min_lines, min_words).withColumnRenamed("doc", "cut_doc")
    rows = documents.select(doc.alias("doc"), F.struct(*documents.columns).alias("row"), "text")
    rows = rows.join(repeated, F.col("doc") == F.col("cut_doc"), "left").select("row", "lines")
    row_type = documents.schema.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            flat = pa.RecordBatch.from_arrays([batch.column("lines"), *row.flatten()], ["", *(f.name for f in row.type)])
            for part in text_slices(flat, "text", SLICE_BYTES):
                n_lines, n_deleted, text = _cut_texts(part.column("text"), part.column(0))
                columns = [text if f.name == "text" else part.column(k + 1) for k, f in enumerate(row.type)]
                rows = pa.StructArray.from_arrays(columns, fields=list(row.type))
                yield pa.RecordBatch.from_arrays([pa.array(n_lines), pa.array(n_deleted), rows], ["n_lines", "n_deleted", "row"])

    return rows.mapInArrow(cut, f"n_lines long, n_deleted long, row {row_type}")


def _cut_texts(texts: pa.Array, repeated: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Lines with words and deleted lines of each text, and the texts without the ``repeated`` ones."""
    lines, text, _ = find_lines(texts)
    listed = repeated.value_lengths().fill_null(0).to_numpy()
    deleted = np.zeros(len(text), bool)
    deleted[np.repeat(lines.first[:-1], listed) + repeated.flatten().to_numpy()] = True
    data, offsets = text_buffer(texts)
    change = np.zeros(len(data) + 2, np.int64)
    change[lines.starts[deleted]] += 1
    np.subtract.at(change, np.minimum(lines.ends[deleted] + 1, offsets[text[deleted] + 1]), 1)  # with the newline
    stay = np.cumsum(change[: len(data)]) == 0
    sizes = np.concatenate([[0], np.cumsum(stay)])[offsets]
    left = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(sizes), pa.py_buffer(data[stay]))
    n_deleted = np.bincount(text[deleted], minlength=len(texts))
    return np.diff(lines.first), n_deleted, pc.if_else(pc.is_valid(texts), left, None).cast(texts.type)


def cut_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and deleted lines of each stored document, and the digest of the text that is left."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    cut = drop_repeated_runs(documents)
    return cut.select("row.doc_id", "n_lines", "n_deleted", F.sha2("row.text", 256).alias("kept_sha256"))
