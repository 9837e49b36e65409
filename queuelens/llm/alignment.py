"""Alignment of two tokenizations of the same texts, for moving what one model learned to another.

Every text is tokenized in full by a byte-level vocabulary (A) and a SentencePiece
vocabulary (B), and both token sequences are checked to spell a space and the text, byte
for byte.  Two tokens are *linked* where their bytes overlap; a *group* is a smallest run
of tokens of both kinds that covers the same bytes.

1. **Anchors.**  Where tokens of both kinds end together and the next ones both begin with
   a space, the text is cut.  A window between two cuts is about a word.
2. **Windows once.**  A window's links and groups depend on its token ids alone, so a task
   remembers them by a 64-bit name of the two tuples of ids and aligns each distinct
   window only once.
3. **Counts of linked pairs** over the whole corpus are summed from one row per pair and
   slice of text.  They return only to the slices whose texts hold the pair, so no table
   that grows with the corpus is ever broadcast or gathered.

Texts that are null, empty, or not spelled exactly by either vocabulary have no tokens:
zeros, and an empty digest.  Repeated rows each count and each give a row.  Very long texts
are aligned whole; a text takes about a hundred bytes of memory per byte.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.llm.stored import stored
from queuelens.llm.words import mix, text_slices

#: Splits a text into the pieces within which the byte-level vocabulary merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text aligned at once, and bytes whose linked pairs are numbered together.
PART_BYTES = 1 << 20
SLICE_BYTES = 32 << 20

#: Distinct windows that a task remembers.
MEMORY_WINDOWS = 200_000


@dataclass
class Tokenizers:
    """The two vocabularies, and the bytes that each of their tokens spells."""

    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    a_bytes: list[bytes]
    b_bytes: list[bytes]

    def __post_init__(self) -> None:
        self.sizes = [np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes)]
        written = [str(k).encode() for k in range(max(map(len, self.sizes)))]
        self.n_digits = np.array([len(x) for x in written])
        width = self.n_digits[-1] + 1  # and one for what follows an id
        self.digits = np.frombuffer(b"".join(x.ljust(width) for x in written), np.uint8).reshape(-1, width)


def load_byte_level(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary from its JSON file; without special tokens, their strings are plain text."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes written as themselves
    byte_at = {chr(b): b for b in plain}
    byte_at |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    single = sorted((t for t in byte_at if t in model["vocab"]), key=model["vocab"].get)
    ranks = {bytes(byte_at[c] for c in token): model["vocab"][token] for token in [*single, *merges]}
    if list(ranks.values()) != sorted(ranks.values()):
        raise ValueError(f"{path}: ids do not follow the order of merges")
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def load_tokenizers(a_path: str, b_path: str) -> Tokenizers:
    a, b = load_byte_level(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    spelled = lambda k, piece: bytes([int(piece[3:5], 16)]) if b.is_byte(k) else piece.replace("▁", " ").encode()
    hidden = lambda k: b.is_control(k) or b.is_unknown(k)
    b_bytes = [b"" if hidden(k) else spelled(k, b.id_to_piece(k)) for k in range(b.get_piece_size())]
    return Tokenizers(a, b, [a.decode_single_token_bytes(k) for k in range(a.n_vocab)], b_bytes)


def align_windows(a: np.ndarray, b: np.ndarray, tokens: Tokenizers) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Align windows that follow each other, given as the ids of all their tokens.

    Gives their groups, written ``a1,a2|b1;a3|b2;``, for each token of A where that text
    stands after its group, how many groups there are up to it, and the linked pairs
    as rows of places in ``a`` and ``b``.
    """
    ends = [np.cumsum(sizes[side]) for sizes, side in zip(tokens.sizes, (a, b))]
    # Each stretch between two neighbouring ends lies in one token of each kind, which are linked by it.
    stretches = np.union1d(*ends)
    links = np.stack([np.searchsorted(end, stretches) for end in ends])

    shared = np.intersect1d(*ends, assume_unique=True)
    group = [np.searchsorted(shared, end) for end in ends]
    order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
    is_last = np.concatenate([np.append(g[1:] != g[:-1], True) for g in group])
    closing = np.concatenate([np.where(is_last[: len(a)], ord("|"), ord(",")), np.where(is_last[len(a) :], ord(";"), ord(","))])
    ids = np.concatenate([a, b])[order]
    digits = tokens.digits[ids]
    digits[np.arange(len(ids)), tokens.n_digits[ids]] = closing[order]
    text = digits[np.arange(digits.shape[1]) <= tokens.n_digits[ids][:, None]]
    upto = np.cumsum(tokens.n_digits[ids] + 1)[np.flatnonzero((closing == ord(";"))[order])]
    return text.tobytes(), upto[group[0]], group[0] + 1, links


class Aligner:
    """Aligns columns of texts in one task; linked pairs are numbered in the order they are met."""

    def __init__(self, tokens: Tokenizers):
        self.tokens = tokens
        self.marked = [np.array([x[:1] == b" " for x in table]) for table in (tokens.a_bytes, tokens.b_bytes)]
        self.windows: dict[int, tuple[bytes, int, bytes]] = {}
        self.start_slice()

    def start_slice(self) -> None:
        """Number linked pairs anew, so that what a task holds does not grow with its texts."""
        self.windows.clear()
        self.pairs: dict[int, int] = {}
        self.counts = np.zeros(0, np.int64)

    def tokenize(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text by A and by B; none where the tokens do not spell a space and the text."""
        a_ids = [self.tokens.a.encode_ordinary(f" {text}") if text else [] for text in texts]
        b_ids = [self.tokens.b.encode(text) if text else [] for text in texts]
        a_bytes, b_bytes = self.tokens.a_bytes.__getitem__, self.tokens.b_bytes.__getitem__
        for k, text in enumerate(texts):
            spelled = f" {text}".encode()
            if not text or b"".join(map(a_bytes, a_ids[k])) != spelled or b"".join(map(b_bytes, b_ids[k])) != spelled:
                a_ids[k], b_ids[k] = [], []
        return a_ids, b_ids

    def _aligned(self, names: list[int], windows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[tuple[bytes, int, bytes]]:
        """Each distinct window's groups as text, their number, and its pairs' numbers, remembered by the name of its ids.

        ``windows`` holds, for A and for B, all ids and where each window starts and stops.
        """
        if len(self.windows) >= MEMORY_WINDOWS:
            self.windows.clear()
        new = [k for k, name in enumerate(names) if name not in self.windows]
        if new:
            sizes = [(stop - start)[new] for _, start, stop in windows]
            uptos = [np.cumsum(n) for n in sizes]
            spread = [np.arange(upto[-1]) + np.repeat(w[1][new] - upto + n, n) for w, n, upto in zip(windows, sizes, uptos)]
            sides = [w[0][at] for w, at in zip(windows, spread)]
            text, upto, groups, links = align_windows(*sides, self.tokens)
            last = uptos[0] - 1
            codes, which = np.unique((sides[0][links[0]] << 32) | sides[1][links[1]], return_inverse=True)
            numbers = np.array([self.pairs.setdefault(code, len(self.pairs)) for code in codes.tolist()], np.int32)[which].tobytes()
            cuts = [upto[last], np.diff(groups[last], prepend=0), 4 * np.searchsorted(links[0], last, "right")]
            text_from = numbers_from = 0
            for k, text_to, n_groups, numbers_to in zip(new, *(cut.tolist() for cut in cuts)):
                self.windows[names[k]] = text[text_from:text_to], n_groups, numbers[numbers_from:numbers_to]
                text_from, numbers_from = text_to, numbers_to
        return [self.windows[name] for name in names]

    def align(self, texts: pa.Array) -> dict[str, list | np.ndarray]:
        """Per text its numbers of tokens, groups and links, the digest of its groups, and its linked pairs."""
        ids = self.tokenize(texts.to_pylist())
        n_tokens = [np.array([len(x) for x in side]) for side in ids]
        arrays = [np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(ids, n_tokens)]
        ends = [np.cumsum(sizes[side]) for sizes, side in zip(self.tokens.sizes, arrays)]
        if not len(arrays[0]):
            none = np.zeros(len(texts), np.int64)
            return {"n_a": none, "n_b": none, "n_groups": none, "n_links": none, "groups_sha256": [""] * len(texts), "links": [b""] * len(texts)}

        # Anchors: both kinds end here, and both next tokens begin with a space.
        _, at_a, at_b = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        marked = [np.append(marks[side[1:]], True) for marks, side in zip(self.marked, arrays)]
        cut = marked[0][at_a] & marked[1][at_b]
        stops = [at_a[cut] + 1, at_b[cut] + 1]
        starts = [np.append(0, stop[:-1]) for stop in stops]

        # A window's name stands for its two tuples of ids; equal windows of this part are looked up once.
        name = np.zeros(len(stops[0]), np.uint64)
        for side, start, stop in zip(arrays, starts, stops):
            place = np.arange(len(side)) - np.repeat(start, stop - start)
            name = mix(name) + np.add.reduceat(mix((side + (place << 20) + 1).astype(np.uint64)), start)
        name, first, which = np.unique(name, return_index=True, return_inverse=True)
        found = self._aligned(name.tolist(), [(side, start[first], stop[first]) for side, start, stop in zip(arrays, starts, stops)])

        # Back to texts: a text's windows follow each other.
        last = np.searchsorted(stops[0], np.cumsum(n_tokens[0]), "right")
        text = np.repeat(np.arange(len(texts)), np.diff(last, prepend=0))
        n_groups = np.array([w[1] for w in found])[which]
        n_links = np.array([len(w[2]) for w in found]) // 4
        flat, begins = np.frombuffer(b"".join([w[2] for w in found]), np.int32), np.cumsum(n_links) - n_links
        n_links = n_links[which]
        upto = np.cumsum(n_links)
        links = flat[np.arange(upto[-1]) + np.repeat(begins[which] - upto + n_links, n_links)]
        total = np.bincount(links, minlength=len(self.pairs))
        total[: len(self.counts)] += self.counts
        self.counts = total
        written, which = [w[0] for w in found], which.tolist()
        spans = zip(np.append(0, last[:-1]).tolist(), last.tolist())
        digests = [hashlib.sha256(b"".join([written[w] for w in which[s:t]])[:-1]).hexdigest() if t > s else "" for s, t in spans]
        return {
            "n_a": n_tokens[0],
            "n_b": n_tokens[1],
            "n_groups": np.bincount(text, n_groups, len(texts)).astype(np.int64),
            "n_links": np.bincount(text, n_links, len(texts)).astype(np.int64),
            "groups_sha256": digests,
            "links": _packed_rows(np.repeat(text, n_links), links, len(texts)),
        }


def _packed_rows(text: np.ndarray, links: np.ndarray, n_texts: int) -> list[bytes]:
    """Each text's distinct pair numbers, as steps from one to the next, with how often each occurs."""
    both, times = np.unique((text << 32) | links, return_counts=True)
    text, links = both >> 32, both & 0xFFFFFFFF
    cuts = np.searchsorted(text, np.arange(n_texts + 1))
    steps = np.diff(links, prepend=0)
    opens = cuts[:-1][np.diff(cuts) > 0]
    steps[opens] = links[opens]
    rows = zip(cuts[:-1].tolist(), cuts[1:].tolist())
    planes = np.stack([steps, times]).astype("<u4")
    return [zlib.compress(planes[:, s:t].tobytes(), 1) if t > s else b"" for s, t in rows]


def _unpacked(row: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The pair numbers and times that :func:`_packed_rows` wrote."""
    steps, times = np.frombuffer(zlib.decompress(row), "<u4").reshape(2, -1).astype(np.int64)
    return np.cumsum(steps), times


ALIGNED = "slice long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"
PAIR = "place long, a long, b long, n long"


def aligned_slices(documents: DataFrame, tokens: Tokenizers) -> DataFrame:
    """A row for each document, and for each slice of texts a row for every pair linked in it."""
    schema = f"{ALIGNED}, {PAIR}"
    names = [column.split(" ")[0] for column in schema.split(", ")]

    def rows(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        types = {"groups_sha256": pa.string(), "links": pa.binary()}
        filled = [pa.array(columns[c], types.get(c, pa.int64())) if c in columns else pa.nulls(n, types.get(c, pa.int64())) for c in names]
        return pa.RecordBatch.from_arrays(filled, names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, name, size = Aligner(tokens), uuid.uuid4().int >> 65, 0

        def pairs() -> pa.RecordBatch:
            codes = np.fromiter(aligner.pairs, np.int64)
            return rows(slice=np.full(len(codes), name), place=np.arange(len(codes)), a=codes >> 32, b=codes & 0xFFFFFFFF, n=aligner.counts)

        for batch in batches:
            for part in text_slices(batch, "text", PART_BYTES):
                found = aligner.align(part.column("text"))
                yield rows(slice=np.full(part.num_rows, name), doc_id=part.column("doc_id"), **found)
                size += part.column("text").nbytes
                if size >= SLICE_BYTES:
                    yield pairs()
                    aligner.start_slice()
                    name, size = uuid.uuid4().int >> 65, 0
        yield pairs()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, schema)


def align_tokens(documents: DataFrame, tokens: Tokenizers) -> DataFrame:
    """Alignment of each document's two tokenizations.

    Gives ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of ``n_groups`` and ``n_links``,
    ``n_best`` (links whose pair is the most frequent one of its B token), ``count_sum`` (how
    often each link's pair is linked in all documents, summed) and ``groups_sha256``.
    """
    slices = stored(aligned_slices(documents, tokens), "alignment")
    pairs = slices.filter("place is not null").select("slice", *[c.split(" ")[0] for c in PAIR.split(", ")])
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # A B token meets at most as many A tokens as that vocabulary has.
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))
    counted = pairs.join(counts, ["a", "b"]).select(F.col("slice").alias("in_slice"), "place", "count", "best")

    def summed(texts: pa.Table, linked: pa.Table) -> pa.Table:
        count, best = np.zeros(linked.num_rows, np.int64), np.zeros(linked.num_rows, bool)
        place = linked.column("place").to_numpy()
        count[place], best[place] = linked.column("count").to_numpy(), linked.column("best").to_numpy()
        sums = np.zeros((texts.num_rows, 2), np.int64)
        for k, row in enumerate(texts.column("links").to_pylist()):
            if row:
                links, times = _unpacked(row)
                sums[k] = times[best[links]].sum(), (times * count[links]).sum()
        out = texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        out = out.append_column("n_best", pa.array(sums[:, 0])).append_column("count_sum", pa.array(sums[:, 1]))
        return out.append_column("groups_sha256", texts.column("groups_sha256"))

    texts = slices.filter("place is null").select(*[c.split(" ")[0] for c in ALIGNED.split(", ")])
    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return texts.groupBy("slice").cogroup(counted.groupBy("in_slice")).applyInArrow(summed, result)


def default_tokenizers() -> Tokenizers:
    """The vocabularies in the folder that the environment variable TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return load_tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def align_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of both tokenizations of every stored document."""
    return align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizers())
