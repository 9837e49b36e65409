"""Exact near-duplicate groups: a Jaccard join over word shingles that leaves out pairs within known groups.

A document's set holds its distinct runs of five words, A-Z in lower case; a text of
fewer words is one run.  Two documents link when their sets' Jaccard similarity is at
least ``percent`` / 100, and linked documents form groups.

1. **One set once.**  Documents with equal sets share one fingerprint and join as one.
2. **Index lists.**  All sets order their shingles alike: those in many documents
   last, as told by a table of counts over hashed shingles of the whole corpus, then
   by hash.  Linked sets share a shingle among their first ones (prefix filter), so only
   those enter the index, each with its position.
3. **Lists by position.**  A list begins with the sets that hold its shingle earliest.  Among near
   copies of one text these have the fewest changes of their own, since changes make rare shingles,
   which come first.  Pairs whose sizes, or whose positions with what can still follow them, rule
   out a link are left out.
4. **Groups before pairs.**  In a long list, a set is compared with the list's first sets, its
   leaders, and with those just before it.  Near copies mostly link with a leader.  What is left
   to compare in a long list is only pairs from different groups so far, so a large group of near
   copies costs few comparisons per member.
5. Each set has a parity sketch: bits that flip once for every shingle hashed to them.  Two
   sketches differ in at most as many bits as the sets have unshared shingles, so pairs that
   differ in more than a link allows are skipped; the others are checked on the whole texts.

The order of shingles only affects speed.  Null texts and texts without words have an
empty set, link with nothing and form groups of their own.  Rows repeated with one id
count as one document.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.groups import linked_groups
from queuelens.llm.stored import stored
from queuelens.llm.words import distinct, mix, run_names, split_words, text_slices, word_names

SHINGLE_WORDS = 5
PERCENT = 75

#: The count table has 2**COUNT_BITS cells, summed in pieces of 2**PIECE_BITS.
COUNT_BITS = 22
PIECE_BITS = 16

#: Bytes of text handled at once; each takes about forty bytes of memory meanwhile.
SLICE_BYTES = 1 << 20

#: Entries of an index list that each later one is compared with: the list's first ones, and those just before it.
LEADERS = 16
BLOCK = 16


def shingle_sets(texts: pa.Array, rank: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; ``rank`` orders them by their cell's rank first."""
    words = split_words(texts, fold_case=True)
    names = word_names(words)
    shingles = run_names(names, SHINGLE_WORDS)
    order = lambda x: x if rank is None else (rank[_cells(x)].astype(np.uint64) << np.uint64(58)) | (x >> np.uint64(6))
    shingles = order(shingles)
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - first >= SHINGLE_WORDS:
            yield distinct(shingles[first : end - SHINGLE_WORDS + 1])
        else:
            yield order(run_names(names[first:end], end - first)) if end > first else names[:0]


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _fingerprint(shingles: np.ndarray) -> int:
    """A 64-bit name of a set."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))
    return int(mix(np.array([total + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles hashed to each bit; between two and four bits a shingle."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def _differing_bits(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ, the longer one folded to the length of the shorter."""
    a, b = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    b = np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)
    return int(np.bitwise_count(a ^ b).sum())


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size, fingerprint and sketch; at the end this task's shingle counts, in pieces."""
    counts = np.zeros(1 << COUNT_BITS, np.uint32)
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            sets = list(shingle_sets(part.column("text")))
            cells, times = np.unique(_cells(np.concatenate(sets)), return_counts=True)
            counts[cells] += times.astype(np.uint32)
            columns = [part.column("doc_id"), [len(s) for s in sets], [_fingerprint(s) if len(s) else None for s in sets]]
            columns = [pa.array(column, pa.int64()) for column in columns]
            sketches = pa.array([_sketch(s) if len(s) else None for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(sets), pa.int32()), sketches], PROFILE)
    counts = np.minimum(counts, 255).astype(np.uint8)
    for piece, cells in enumerate(counts.reshape(-1, 1 << PIECE_BITS)):
        packed = zlib.compress(cells.tobytes(), 1)
        none = pa.nulls(1, pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array([piece], pa.int32()), pa.array([packed])], PROFILE)


PROFILE = ["doc_id", "n_shingles", "set_id", "piece", "packed"]


def _sum_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the tasks' counts of each piece."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, packed in zip(*(column.to_pylist() for column in batch.columns)):
            cells = np.frombuffer(zlib.decompress(packed), np.uint8)
            sums[piece] = sums.get(piece, 0) + cells.astype(np.int64)
    for piece, cells in sums.items():
        cells = np.minimum(cells, 2**32 - 1).astype("<u4")
        yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "counts": [cells.tobytes()]})


def _shingle_ranks(counts: DataFrame) -> np.ndarray:
    """Rank 0 for the cells of rare shingles, higher for cells that stand out by more; one byte a cell."""
    cells = np.zeros((1 << (COUNT_BITS - PIECE_BITS), 1 << PIECE_BITS), "<u4")
    # One row a piece, 16 MB in all whatever the corpus; an iterator would run a job for every partition.
    for piece, sums in counts.repartition("piece").mapInArrow(_sum_pieces, "piece int, counts binary").collect():
        cells[piece] = np.frombuffer(sums, "<u4")
    mean = cells.mean()
    usual = mean + 6 * np.sqrt(mean) + 4
    ranks = np.zeros(cells.shape, np.uint8)
    for piece, sums in enumerate(cells):  # a piece at a time, to keep the driver small
        ranks[piece] = np.where(sums > usual, np.log2(np.maximum(sums, 1)).astype(np.uint8) + 1, 0)
    return ranks.reshape(-1)


def _index_entries(batches: Iterator[pa.RecordBatch], rank: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The first shingles of each set, with their position; a set that a task meets again is left out."""
    seen: set[int] = set()
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            entries, ids, sizes = [], [], []
            for shingles, ranked in zip(shingle_sets(part.column("text")), shingle_sets(part.column("text"), rank)):
                if len(shingles) and (set_id := _fingerprint(shingles)) not in seen:
                    seen.add(set_id)
                    n = len(shingles)
                    entries.append(ranked[: n + percent * n // -100 + 1])
                    ids.append(set_id)
                    sizes.append(n)
            if entries:
                lengths = [len(e) for e in entries]
                position = np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])
                yield pa.RecordBatch.from_pydict(
                    {
                        "shingle": np.concatenate(entries).view(np.int64),
                        "set_id": np.repeat(np.array(ids, np.int64), lengths),
                        "size": np.repeat(np.array(sizes, np.int32), lengths),
                        "position": position,
                    }
                )


def _may_link(size_a, position_a, size_b, position_b, percent: int):
    """Whether two sets can link if this shingle is the first that both have; for arrays and columns."""
    shared_at_least = percent * (size_a + size_b)
    rest = 100 + percent
    return (rest * (size_a - position_a) >= shared_at_least) & (rest * (size_b - position_b) >= shared_at_least)


def _compare_lists(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Candidate pairs from entries sorted by shingle and position, and the entries of lists too long to compare whole.

    Gives pairs as ``a``, ``b`` and list entries as ``shingle``, ``a``, ``size``, ``position``.
    """
    held = np.zeros((4, 0), np.int64)  # the open list: its leaders and at least its last BLOCK entries
    n_held = 0  # entries of the open list so far
    for batch in batches:
        new = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
        if not new.shape[1]:
            continue
        rows = np.concatenate([held, new], axis=1)
        shingle, ids, size, position = rows
        fresh = np.arange(len(shingle)) >= held.shape[1]
        begins = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        length = np.diff(np.append(begins, len(shingle)))
        first = np.repeat(begins, length)
        place = np.arange(len(shingle)) - first
        dropped = n_held - held.shape[1]  # entries of the open list that are no longer held
        total = length + np.where(begins == 0, dropped, 0)

        pairs = []
        later = np.flatnonzero(fresh)
        for lead in range(LEADERS):
            later = later[place[later] > lead]
            pairs.append((first[later] + lead, later))
        for back in range(1, BLOCK + 1):
            later = later[place[later] >= LEADERS + back]
            pairs.append((later - back, later))
        left, right = (np.concatenate(side) for side in zip(*pairs))
        good = _may_link(size[left], position[left], size[right], position[right], percent) & (ids[left] != ids[right])
        a, b = np.minimum(ids[left], ids[right])[good], np.maximum(ids[left], ids[right])[good]
        if len(a):
            a, b = np.unique(np.stack([a, b]), axis=1)
            yield _found(a=a, b=b)
        long = np.repeat(total > LEADERS + BLOCK, length)
        told = ~fresh & (n_held > LEADERS + BLOCK)
        if (at := np.flatnonzero(long & ~told)).size:
            yield _found(shingle=shingle[at], a=ids[at], size=size[at], position=position[at])

        n_held = int(total[-1])
        keep = np.arange(begins[-1], len(shingle))
        if n_held > LEADERS + BLOCK:
            keep = np.append(keep[:LEADERS], keep[LEADERS:][-BLOCK:])
        held = rows[:, keep]


CANDIDATE = "shingle long, a long, b long, size long, position long"


def _found(**columns: np.ndarray) -> pa.RecordBatch:
    n = len(columns["a"])
    names = ["shingle", "a", "b", "size", "position"]
    return pa.RecordBatch.from_arrays([pa.array(columns[c]) if c in columns else pa.nulls(n, pa.int64()) for c in names], names)


def _pairs_between_groups(entries: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of entries of one list whose sets are in different groups so far and may link.

    One side leaves out the list's largest group, so a list that is one group gives nothing.
    """
    entries = entries.join(groups.withColumnRenamed("node", "a"), "a", "left").withColumn("root", F.coalesce("root", "a"))
    entries = stored(entries, "near_duplicates")
    largest = entries.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    largest = largest.groupBy("shingle").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
    entries = entries.join(stored(largest, "near_duplicates"), "shingle")
    x, y = entries.filter("root <> largest").alias("x"), entries.alias("y")
    column = lambda side, name: F.col(f"{side}.{name}")
    once = (column("y", "root") == column("y", "largest")) | (column("x", "a") < column("y", "a"))
    may = _may_link(*[column(s, c) for s in "xy" for c in ("size", "position")], percent)
    pairs = x.join(y, (column("x", "shingle") == column("y", "shingle")) & (column("x", "root") != column("y", "root")) & once & may)
    return pairs.select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b")).distinct()


def _close(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sketches differ in no more bits than a link allows."""
    for batch in batches:
        sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
        sketches = zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())
        differ = np.array([_differing_bits(a, b) for a, b in sketches], np.int64)
        near = (100 + percent) * differ <= (100 - percent) * sizes
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _verified(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs ``a``, ``b`` whose texts link; pairs with one ``a`` that follow each other build its set once."""
    last, left = None, None
    for batch in batches:
        links = []
        for part in text_slices(batch, "text_b", SLICE_BYTES):
            for k, right in enumerate(shingle_sets(part.column("text_b"))):
                if (a := part.column("a")[k].as_py()) != last:
                    last, left = a, next(shingle_sets(part.column("text_a").slice(k, 1)))
                both = len(np.intersect1d(left, right, assume_unique=True))
                if 100 * both >= percent * (len(left) + len(right) - both):
                    links.append((a, part.column("b")[k].as_py()))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _links(pairs: DataFrame, documents: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate ``pairs`` that link, by their whole texts where their sketches allow it."""
    side = lambda name: sets.select(*[F.col(c).alias(n) for c, n in (("set_id", name), ("size", f"size_{name}"), ("sketch", f"sketch_{name}"))])
    pairs = pairs.join(side("a"), "a").join(side("b"), "b")
    pairs = stored(pairs.mapInArrow(lambda batches: _close(batches, percent), "a long, b long"), "near_duplicates")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets.select("set_id", "doc_id"), "set_id")
    texts = stored(documents.join(needed, "doc_id").select("set_id", "text"), "near_duplicates")
    side = lambda name: texts.select(F.col("set_id").alias(name), F.col("text").alias(f"text_{name}"))
    pairs = pairs.join(side("b"), "b").join(side("a"), "a")
    return pairs.mapInArrow(lambda batches: _verified(batches, percent), "a long, b long")


def near_duplicate_groups(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the document's group."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(
        documents.mapInArrow(_profiles, "doc_id long, n_shingles long, set_id long, piece int, packed binary"),
        "near_duplicates",
    )
    rank = _shingle_ranks(profiles.filter("piece is not null").select("piece", "packed"))
    profiles = profiles.filter("piece is null").drop("piece")
    sets = profiles.filter("set_id is not null").groupBy("set_id")
    sets = sets.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("packed").alias("sketch"))
    profiles = profiles.drop("packed")

    entries = documents.mapInArrow(
        lambda batches: _index_entries(batches, rank, percent), "shingle long, set_id long, size int, position int"
    )
    entries = entries.repartition("shingle").sortWithinPartitions("shingle", "position", F.desc("size"), "set_id")
    found = stored(entries.mapInArrow(lambda batches: _compare_lists(batches, percent), CANDIDATE), "near_duplicates")
    pairs = found.filter("b is not null").select("a", "b").distinct()
    links = stored(_links(pairs, documents, sets, percent), "near_duplicates")
    long_lists = found.filter("b is null").select("shingle", "a", "size", "position").distinct()
    rest = _pairs_between_groups(long_lists, linked_groups(links), percent).checkpoint()
    if not rest.isEmpty():
        links = links.union(_links(rest, documents, sets, percent))
    groups = linked_groups(links).withColumnRenamed("node", "set_id")

    grouped = profiles.join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = grouped.join(least, "root", "left")
    return grouped.select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The document of smallest id of each near-duplicate group, with all its columns.

    Of rows repeated with one id, one stays.  Rows without an id all stay, since no group
    can name them.
    """
    firsts = near_duplicate_groups(documents).filter("doc_id = component_id").select("doc_id").distinct()
    kept = documents.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(documents.filter("doc_id is null"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
