"""Remove passages that repeat: level-wise doubling of repeated word windows.

A window of ``length`` words is removed when the same words also start earlier
(in a document of smaller id, or earlier in the same one).  A window can only
repeat if its halves do, so windows of half the length come first:

1. Of every ``length // 2 + 1`` consecutive half windows the one with the smallest
   hash is looked up among all documents.  Equal passages choose equal half
   windows, so none is missed, and only about one in six is sent around.
2. Where such a half window repeats, the full windows that chose it are extended to
   twice its length and looked up in turn.  Those found again start a removal.

Longer windows need no level of their own: their words are those of repeated
windows of this length.  Rows with one hash are sorted and read as a stream, so a
passage shared by a third of all documents never gathers in memory.

A null text has no words.  Texts shorter than a window keep all their words.  Rows
repeated with id and text count as one document and get the same result; rows
that share only an id count as different documents.  Only ``doc_id`` and ``text``
are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.words import Words, mix, run_names, sliding, split_words, text_slices, word_names

_LAST = np.uint64(2**64 - 1)


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names of half and full windows, the hash each full window chooses by, and each word's text.

    A full window that would cross into the next text chooses 0.
    """
    half = length // 2
    text = np.repeat(np.arange(len(words.first) - 1), words.counts())
    names = word_names(words)
    halves, full = run_names(names, half), run_names(names, length)
    if not len(full):
        return halves, full, full, text
    chosen = sliding(mix(halves), length - half + 1, np.minimum)
    chosen[text[: len(chosen)] != text[length - 1 :]] = 0
    return halves, full, chosen, text


def half_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The half windows that full windows choose: ``window``, ``doc_id``, ``doc``, ``start``."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"))
            halves, _, chosen, text = _windows(words, length)
            if len(chosen):
                width = length - length // 2 + 1
                edge = np.zeros(width - 1, np.uint64)
                reach = sliding(np.concatenate([edge, chosen, edge]), width, np.maximum)
                at = np.flatnonzero(mix(halves) == reach)
                yield _placed(part, halves[at], text[at], at - words.first[text[at]])


def full_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The full windows whose chosen half window is among the text's repeated ones, ``starts``."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"))
            halves, full, chosen, text = _windows(words, length)
            if len(chosen):
                repeated = np.full(len(halves), _LAST)
                at = _positions(words, part.column("starts"))
                repeated[at] = mix(halves[at])
                at = np.flatnonzero(sliding(repeated, length - length // 2 + 1, np.minimum) == chosen)
                yield _placed(part, full[at], text[at], at - words.first[text[at]])


def _placed(part: pa.RecordBatch, windows: np.ndarray, text: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    text = pa.array(text)
    return pa.RecordBatch.from_pydict(
        {
            "window": windows.view(np.int64),
            "doc_id": part.column("doc_id").take(text),
            "doc": part.column("doc").take(text),
            "start": start.astype(np.int32),
        }
    )


def _positions(words: Words, starts: pa.Array) -> np.ndarray:
    """Word indices from lists of word numbers within each text."""
    lengths = starts.value_lengths().fill_null(0).to_numpy()
    return np.repeat(words.first[:-1], lengths) + starts.flatten().to_numpy()


def repeated(batches: Iterator[pa.RecordBatch], keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by window, document and start, those whose window occurs at another place too.

    With ``keep_first``, the first place of each window is left out.
    """
    held: pa.Table | None = None  # rows at the first place of the last window, while no other place is known
    first = None  # window and place where the last window first occurs
    for batch in batches:
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("window", "doc", "start")]
        if not batch.num_rows:
            continue
        window = columns[0]
        opens = np.append(True, window[1:] != window[:-1])
        opens[0] = first is None or window[0] != first[0]
        run = np.cumsum(opens)
        begins = np.flatnonzero(opens)
        lead = [np.concatenate([[first[k] if first else c[0]], c[begins]])[run] for k, c in enumerate(columns)]
        later = (columns[1] != lead[1]) | (columns[2] != lead[2])
        shared = np.zeros(run[-1] + 1, bool)
        shared[run[later]] = True
        if held is not None:
            if shared[0]:
                yield from held.to_batches()
            if shared[0] or opens[0] or run[-1]:
                held = None
        keep = later if keep_first else shared[run]
        yield batch.filter(pa.array(keep))
        if not keep_first and not shared[-1]:
            rest = pa.Table.from_batches([batch.filter(pa.array(run == run[-1]))])
            held = rest if held is None else pa.concat_tables([held, rest])
        first = tuple(lead[k][-1] for k in range(3))


def kept_words(batches: Iterator[pa.RecordBatch], length: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    """Count the words under removed windows, ``starts``, and join the others by single spaces."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"))
            change = np.zeros(len(words.starts) + length + 1, np.int64)
            at = np.unique(_positions(words, part.column("starts")))
            change[at] += 1
            change[at + length] -= 1
            kept = np.cumsum(change[: len(words.starts)]) == 0
            starts, sizes = words.starts[kept], (words.ends - words.starts)[kept] + 1
            ends = np.cumsum(sizes)
            source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
            joined = np.append(words.data, np.uint8(0x20))[source]
            joined[ends - 1] = 0x20
            joined = joined.tobytes()
            n_kept = np.concatenate([[0], np.cumsum(kept)])[words.first]
            cuts = np.concatenate([[0], ends])[n_kept].tolist()
            texts = [joined[a : max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:])]
            columns = {
                "doc_id": part.column("doc_id"),
                "n_words": words.counts(),
                "n_removed": words.counts() - np.diff(n_kept),
                "kept_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
            }
            if with_text:
                columns["kept_text"] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_pydict(columns)


def drop_repeated_passages(documents: DataFrame, length: int = 20, with_text: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and, with ``with_text``, ``kept_text``."""
    places = "window long, doc_id long, doc long, start int"
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    documents = documents.withColumn("doc", F.xxhash64("doc_id", "text"))

    def with_starts(windows: DataFrame, keep_first: bool) -> DataFrame:
        rows = windows.repartition("window").sortWithinPartitions("window", "doc_id", "doc", "start")
        found = rows.mapInArrow(lambda batches: repeated(batches, keep_first), places)
        starts = found.groupBy("doc").agg(F.collect_list("start").alias("starts"))
        return documents.join(starts, "doc", "left")

    halves = documents.mapInArrow(lambda batches: half_windows(batches, length), places)
    full = with_starts(halves, False).filter("starts is not null")
    full = full.mapInArrow(lambda batches: full_windows(batches, length), places)
    result = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return with_starts(full, True).mapInArrow(lambda batches: kept_words(batches, length, with_text), result)


def trim_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each stored document that repeat an earlier passage of 20 words, and the digest of the rest."""
    return drop_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
