"""Language-model scores by context-tree weighting over bytes.

A text is read as its words, A-Z in lower case, each followed by a space, and one end
mark.  Each byte is predicted from the ``DEPTH`` bytes before it, as eight binary choices.
Every context of 0 to ``DEPTH`` bytes keeps, for each choice, how often a zero and a one
followed in the training texts:

* its own estimate of the choice is Krichevsky and Trofimov's, ``(ones + 1/2) / (all + 1)``;
* its weight against all longer contexts is how well that estimate would have coded the
  training texts there, compared with how well the longer contexts did.

The prediction mixes the estimates of all depths by these weights.  A context that no
training text shows has no estimate, and mixing starts at the longest one that was seen.

A context and the byte after it fit one integer, the latest byte first, so that sorting
puts each context's longer ones next to each other:

1. Tasks count the distinct integers of their texts, and sums over all tasks are stored.
2. Subtrees below three bytes of context are weighted where they lie, and only the sums that
   contexts of up to two bytes need (at most 65,793 contexts) come together.
3. Texts are dealt into blocks of bounded size.  A block asks for the values of its own
   distinct integers and adds them up, so no task ever holds the whole model.

The usual word model with add-one smoothing is scored along, for comparison; its word
counts travel the same way, under 63-bit names.

Null texts count as empty and hold just the end.  Repeated rows each count and each give
a row.  Without training texts every choice has probability 1/2.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.stored import stored
from queuelens.llm.words import LOWER, SPACE, distinct, split_words, text_buffer, text_slices, word_names

#: Bytes of context; with the byte they predict, they must leave a 64-bit integer's sign free.
DEPTH = 5

#: Context bytes that share a subtree, which one task weights.
SUBTREE = 3

#: Marks the end of a text; no text in UTF-8 holds this byte.
END = 0xFF

#: Bytes of text handled at once, and bytes of text in a block.
PART_BYTES = 1 << 19
BLOCK_BYTES = 16 << 20

#: Distinct integers a task merges before it hands them on, and integers weighted at once.
MERGED_ROWS = 3 << 18
TREE_ROWS = 1 << 16

#: Integers of words are negative; this one counts the ends of texts.
END_OF_TEXT = np.int64(-(2**63))


def context_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte to predict with its context as one integer, and the text it is in."""
    data, offsets = text_buffer(texts)
    tail = [0x20] + [END] * DEPTH  # the ends also are the context of the next text's first bytes
    data = np.insert(LOWER[data], np.repeat(offsets[1:], len(tail)), np.tile(np.array(tail, np.uint8), len(texts)))
    text = np.repeat(np.arange(len(texts)), np.diff(offsets) + len(tail))
    space = SPACE[data]
    stays = ~(space & np.append(True, (space | (data == END))[:-1]))
    data, text = np.where(space, np.uint8(0x20), data)[stays], text[stays]
    data = np.append(np.full(DEPTH, END, np.uint8), data)
    keys = data[DEPTH:].astype(np.int64)
    for back in range(1, DEPTH + 1):
        keys |= data[DEPTH - back : -back].astype(np.int64) << (8 * (DEPTH - back + 1))
    scored = np.ones(len(keys), bool)
    upto = np.cumsum(np.bincount(text, minlength=len(texts)))
    scored[upto[:, None] - np.arange(1, DEPTH)] = False  # only the first end of a text is its own
    return keys[scored], text[scored]


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word and end as one integer, and the text it is in."""
    words = split_words(texts, fold_case=True)
    names = word_names(words).view(np.int64) | END_OF_TEXT
    every = np.arange(len(texts))
    return np.append(names, np.full(len(texts), END_OF_TEXT)), np.append(np.repeat(every, words.counts()), every)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[begins], np.add.reduceat(counts[order], begins) if len(keys) else counts


def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct integers of ``text``, counted where ``training`` holds; others come with a count of 0."""
    held, n_held = [(np.zeros(0, np.int64),) * 2], 0
    for batch in batches:
        for part in text_slices(batch, "text", PART_BYTES):
            training = part.column("training").to_numpy(zero_copy_only=False).astype(bool)
            for keys, text in (context_keys(part.column("text")), word_keys(part.column("text"))):
                learned = training[text]
                held += [np.unique(keys[learned], return_counts=True), (rest := distinct(keys[~learned]), np.zeros(len(rest), np.int64))]
                n_held += len(held[-1][0]) + len(held[-2][0])
            if n_held > MERGED_ROWS:
                held = [_summed(*map(np.concatenate, zip(*held)))]
                n_held = len(held[0][0])
                if n_held > MERGED_ROWS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], ["key", "n"])
                    held, n_held = [(np.zeros(0, np.int64),) * 2], 0
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(*map(np.concatenate, zip(*held)))], ["key", "n"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function of positive numbers, by Stirling's series eight steps up."""
    lower = np.prod([x + k for k in range(8)], axis=0)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(lower)


@dataclass
class Level:
    """The binary choices after all contexts of one length: ``nodes`` holds context and choice, in order."""

    nodes: np.ndarray
    ones: np.ndarray
    total: np.ndarray
    longer: np.ndarray | None = None  # log probability that the longer contexts gave the training texts

    def __post_init__(self) -> None:
        half = np.full(1, 0.5)
        own = _log_gamma(self.ones + 0.5) + _log_gamma(self.total - self.ones + 0.5) - 2 * _log_gamma(half) - _log_gamma(self.total + 1.0)
        self.weighted = own if self.longer is None else np.logaddexp(own, self.longer) - np.log(2)
        self.share = np.ones(len(own)) if self.longer is None else 1 / (1 + np.exp(np.clip(self.longer - own, -700, 700)))

    def mixed(self, at: np.ndarray, bit: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Probability of each ``bit`` at nodes ``at``, given that of the longer contexts (nan where none was seen)."""
        ones, total = self.ones[at], self.total[at]
        own = (np.where(bit, ones, total - ones) + 0.5) / (total + 1)
        share = np.where(np.isnan(longer), 1.0, self.share[at])
        return np.where(total > 0, share * own + (1 - share) * np.nan_to_num(longer), np.nan)

    def parents(self) -> tuple[np.ndarray, np.ndarray]:
        """The same choices after contexts one byte shorter, distinct, and where each node's is among them."""
        return np.unique((self.nodes >> 16 << 8) | (self.nodes & 0xFF), return_inverse=True)

    def shorter(self) -> tuple[Level, np.ndarray]:
        """The level of contexts one byte shorter, and where each node's parent is in it."""
        nodes, parent = self.parents()
        sums = [np.bincount(parent, x, len(nodes)) for x in (self.ones, self.total, self.weighted)]
        return Level(nodes, *sums), parent


def _subtree(keys: np.ndarray, counts: np.ndarray) -> tuple[list[tuple[Level, np.ndarray]], np.ndarray]:
    """Levels from the deepest up to ``SUBTREE`` with each choice's node in them, and each choice's bit.

    A key stands for eight choices: at each bit of its byte, given the bits before it.
    """
    byte, depth = (keys & 0xFF)[:, None], np.arange(8)
    nodes = ((keys[:, None] >> 8 << 8) | (1 << depth) | (byte >> (8 - depth))).reshape(-1)
    bit = ((byte >> (7 - depth)) & 1).reshape(-1)
    nodes, at = np.unique(nodes, return_inverse=True)
    counts = np.repeat(counts, 8)
    levels = [(Level(nodes, np.bincount(at, counts * bit, len(nodes)), np.bincount(at, counts, len(nodes))), at)]
    for _ in range(DEPTH - SUBTREE):
        level, parent = levels[-1][0].shorter()
        levels.append((level, parent[levels[-1][1]]))
    return levels, bit


def _whole_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of sorted batches, cut only between subtrees."""
    keys = counts = np.zeros(0, np.int64)
    for batch in batches:
        keys, counts = np.append(keys, batch.column(0).to_numpy()), np.append(counts, batch.column(1).to_numpy())
        if len(keys) > TREE_ROWS:
            subtree = keys >> (8 * (DEPTH - SUBTREE + 1))
            end = int(np.searchsorted(subtree, subtree[-1]))
            if end:
                yield keys[:end], counts[:end]
                keys, counts = keys[end:], counts[end:]
    if len(keys):
        yield keys, counts


def _sums_above(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What subtrees add to the contexts just above them."""
    for keys, counts in _whole_subtrees(batches):
        top = _subtree(keys, counts)[0][-1][0]
        nodes, parent = top.parents()
        sums = [np.bincount(parent, x, len(nodes)) for x in (top.ones, top.total, top.weighted)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (nodes, *sums)], ["node", "ones", "total", "longer"])


def gram_scores(counts: DataFrame) -> DataFrame:
    """``key`` and ``value``, the log10 probability of its byte after its context, from ``key`` and ``n``."""
    subtree = F.shiftright("key", 8 * (DEPTH - SUBTREE + 1))
    tree = counts.filter("key >= 0").select("key", "n").repartition(subtree).sortWithinPartitions("key")
    sums = tree.mapInArrow(_sums_above, "node long, ones double, total double, longer double")
    # At most 65,536 contexts of two bytes, with 255 choices each.
    sums = sums.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("ones", "total", "longer")]).orderBy("node").toArrow()
    above = [Level(*[sums.column(k).to_numpy() for k in range(4)])]
    for _ in range(SUBTREE - 1):
        above.append(above[-1].shorter()[0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _whole_subtrees(batches):
            levels, bit = _subtree(keys, n)
            chance = np.full(len(bit), np.nan)
            for level, at in levels:
                chance = level.mixed(at, bit, chance)
            nodes = levels[-1][0].nodes[levels[-1][1]]
            for level in above:
                nodes = (nodes >> 16 << 8) | (nodes & 0xFF)
                chance = level.mixed(np.searchsorted(level.nodes, nodes), bit, chance)
            value = np.log10(np.where(np.isnan(chance), 0.5, chance)).reshape(-1, 8).sum(axis=1)
            yield pa.RecordBatch.from_pydict({"key": keys, "value": value})

    return tree.mapInArrow(score, "key long, value double")


def _distinct_keys(texts: pa.Table) -> pa.Table:
    """The distinct integers of one block of texts."""
    found, n_merged = [np.zeros(0, np.int64)], 0
    for batch in texts.to_batches():
        for part in text_slices(batch, "text", PART_BYTES):
            found += [distinct(keys(part.column("text"))[0]) for keys in (context_keys, word_keys)]
            if sum(map(len, found)) > 2 * n_merged + MERGED_ROWS // 4:
                found = [distinct(np.concatenate(found))]
                n_merged = len(found[0])
    keys = distinct(np.concatenate(found))
    return pa.table({"in_block": np.full(len(keys), texts.column("block")[0].as_py()), "key": keys})


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Score every text of ``documents`` by a model learned from those where ``training`` holds.

    Gives ``doc_id``, ``training``, ``n_tokens`` (words and the end), ``n_known`` (those that
    training texts hold), ``train_tokens``, the log10 probabilities of the text by the word
    model, ``base_score``, and by the context tree, ``score``, and the tree's code length,
    ``bits_per_byte``.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    counts = rows.select("text", "training").mapInArrow(count_keys, "key long, n long")
    counts = stored(counts.groupBy("key").agg(F.sum("n").alias("n")), "context_tree")
    train_tokens, n_distinct = counts.filter("key < 0 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    n_blocks = size // BLOCK_BYTES + 1
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))).repartition(n_blocks, "block")
    wanted = blocks.groupBy("block").applyInArrow(_distinct_keys, "in_block long, key long")
    values = gram_scores(counts).unionByName(counts.filter("key < 0").select("key", F.col("n").cast("double").alias("value")))
    values = wanted.join(values, "key").select("in_block", "key", "value")

    def score(texts: pa.Table, values: pa.Table) -> pa.Table:
        values = values.select(["key", "value"]).sort_by("key")
        keys, value = (column.to_numpy() for column in values.columns)

        def looked_up(wanted: np.ndarray) -> np.ndarray:
            wanted, at = np.unique(wanted, return_inverse=True)
            return value[np.searchsorted(keys, wanted)][at]

        results = []
        for batch in texts.to_batches():
            for part in text_slices(batch, "text", PART_BYTES):
                total = lambda text, x=None: np.bincount(text, x, part.num_rows)
                grams, grams_in = context_keys(part.column("text"))
                scores = total(grams_in, looked_up(grams))
                words, text = word_keys(part.column("text"))
                known = looked_up(words)
                base = np.log10((known + 1) / (train_tokens + n_distinct + 1))
                columns = {
                    "doc_id": part.column("doc_id"),
                    "training": part.column("training"),
                    "n_tokens": total(text),
                    "n_known": total(text, known > 0).astype(np.int64),
                    "train_tokens": np.full(part.num_rows, train_tokens),
                    "base_score": total(text, base),
                    "score": scores,
                    "bits_per_byte": -scores / np.log10(2) / total(grams_in),
                }
                results.append(pa.RecordBatch.from_pydict(columns))
        return pa.Table.from_batches(results)

    result = "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return blocks.groupBy("block").cogroup(values.groupBy("in_block")).applyInArrow(score, result)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all stored documents by a model learned from six in seven of them, told by their id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), *scored.columns[2:])
