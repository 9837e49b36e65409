"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text's features are the distinct character n-grams it holds.  Each feature is
worth its log-count ratio between toxic and other training texts, and a logistic
regression over the features so scaled gives the score.  N-grams are hashed into
a table of fixed size, so the model does not grow with the corpus.

Training uses at most about ``max_rows`` labelled rows, drawn by a hash of their
id; scoring covers every whole text.  A null text counts as empty and gets the
score of a text without features.  Rows with a null label do not train.  When
the training rows hold a single class, every score is that class's share (0
without any).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.stored import stored
from queuelens.llm.words import SPACE, mix, text_buffer, text_slices

#: Lengths of the n-grams, and the bits of their hash.
ORDERS = (4, 5, 6)
HASH_BITS = 20

#: Bytes of text handled at once; each takes about a hundred bytes of memory meanwhile.
SLICE_BYTES = 1 << 18

#: Lower case of each character of the basic plane that has a single one.
_LOWER = np.array([ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(1 << 16)], np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each hashed n-gram that counts, and the score of none, in log-odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features_of(texts: pa.Array, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, hashed n-gram), each once; with ``chosen``, only n-grams it marks."""
    data, offsets = text_buffer(texts)
    data = np.where(SPACE[data], np.uint8(0x20), data) if data.size else data
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    plane = characters < (1 << 16)
    characters = np.where(plane, _LOWER[np.where(plane, characters, 0)], characters)
    text = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(starts))
    found, names = [], characters * np.uint32(0x9E3779B1)
    for order in range(2, max(ORDERS) + 1):
        if len(characters) < order:
            break
        names = (names[:-1] ^ (names[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + characters[order - 1 :]
        if order in ORDERS:
            slots = (names * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - HASH_BITS)
            at = np.arange(len(slots)) if chosen is None else np.flatnonzero(chosen[slots])
            at = at[text[at] == text[at + order - 1]]
            found.append((text[at] << HASH_BITS) | slots[at])
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_features: int = 16_384, min_texts: int = 5
) -> ToxicityModel:
    """Train on the rows of ``labels`` (``doc_id``, ``toxic``), or on about ``max_rows`` of them."""
    labels = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_rows / max(labels.count(), 1)
    if share < 1:
        labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    rows = stored(rows.select("text", F.col("toxic").cast("int").alias("toxic")).repartition(8), "toxicity")
    n_toxic, n_rows = rows.agg(F.sum("toxic"), F.count("*")).first()
    if not n_toxic or n_toxic == n_rows:
        score = (n_toxic or 0) / max(n_rows, 1)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), math.inf if score else -math.inf)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), np.int64)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                text, slots = features_of(part.column("text"))
                toxic = part.column("toxic").to_numpy()[text]
                for k in (0, 1):
                    counts[k] += np.bincount(slots[toxic == k], minlength=1 << HASH_BITS)
        slots = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_pydict({"feature": slots, "clean": counts[0, slots], "toxic": counts[1, slots]})

    counts = rows.mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = F.log((1 + F.col("toxic")) / (1 + n_toxic)) - F.log((1 + F.col("clean")) / (1 + n_rows - n_toxic))
    counts = counts.filter(F.col("toxic") + F.col("clean") >= min_texts).select("feature", ratio.alias("ratio"), "toxic", "clean")
    strength = F.abs("ratio") * F.sqrt(F.col("toxic") + F.col("clean"))
    best = sorted(counts.orderBy(strength.desc(), "feature").limit(max_features).select("feature", "ratio").collect())
    features, ratios = np.array([b[0] for b in best], np.int64), np.array([b[1] for b in best])

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = _marked(features)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                text, slots = features_of(part.column("text"), chosen)
                ids = np.searchsorted(features, slots).astype(np.int32)
                cut = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                listed = lambda values: pa.ListArray.from_arrays(cut, values)
                yield pa.RecordBatch.from_pydict(
                    {"label": part.column("toxic").cast("double"), "ids": listed(ids), "ratios": listed(ratios[ids])}
                )

    vector = F.udf(lambda ids, values: Vectors.sparse(len(features), ids, values), VectorUDT())
    train = rows.mapInArrow(scaled, "label double, ids array<int>, ratios array<double>")
    train = train.select("label", vector("ids", "ratios").alias("features"))
    fitted = LogisticRegression(regParam=1e-3, maxIter=40, standardization=False).fit(train)
    return ToxicityModel(features, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def _marked(features: np.ndarray) -> np.ndarray:
    chosen = np.zeros(1 << HASH_BITS, bool)
    chosen[features] = True
    return chosen


def scores_of(texts: pa.Array, model: ToxicityModel, weights: np.ndarray) -> np.ndarray:
    """Score of each text; ``weights`` is the model's table from :func:`weight_table`."""
    text, slots = features_of(texts, weights != 0)
    odds = model.bias + np.bincount(text, weights[slots], len(texts))
    return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def weight_table(model: ToxicityModel) -> np.ndarray:
    table = np.zeros(1 << HASH_BITS)
    table[model.features] = model.weights
    return table


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = weight_table(model)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                scores = scores_of(part.column("text"), model, weights)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": scores})

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = weight_table(model)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                yield part.filter(pa.array(scores_of(part.column("text"), model, weights) < threshold))

    return documents.mapInArrow(clean, documents.schema)


def in_held_out_fold(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept out of training: one in ``folds``, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored document with a model trained on the labels outside the held-out fold."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(documents, labels.filter(~in_held_out_fold(F.col("doc_id"))))
    return score_toxicity(documents, model).select(
        "doc_id",
        in_held_out_fold(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
