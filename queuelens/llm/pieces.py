"""SentencePiece encoding and decoding with the work for common word prefixes done once.

A text is cut into marked words (a word with the spaces before it).  The distinct
words of a batch are sorted and walked depth-first like a trie: the best
segmentation of each prefix is kept on a stack, so words that begin alike share it,
and each further character is settled by one forward step.

The forward step depends on the vocabulary.  For a unigram vocabulary it is Viterbi's:
the piece that gives the prefix the highest total score.  For a byte-pair vocabulary a
total of scores has no meaning (they only rank merges); there, each prefix has exactly
one last piece that merging would also produce next to the piece before it, and the
step finds that one.  Tests compare the result with the reference library.

Characters outside the vocabulary become byte pieces, or the unknown piece if it has
none.  Null and empty texts give no pieces.  U+2581, the mark itself, reads as a space.
Decoding gives back the exact text; ids of control pieces are skipped.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.words import Words, text_buffer, text_slices, word_names

MARK = "▁"
NEVER = float("inf")

#: Distinct words whose pieces a task remembers between batches.
MEMORY_WORDS = 200_000

#: Bytes of text handled at once; each takes about sixty bytes of memory meanwhile.
SLICE_BYTES = 1 << 18


@dataclass
class Vocabulary:
    """Pieces with their ids and scores; ``bytes_at`` maps a byte to its piece."""

    ids: dict[str, int]
    scores: list[float]
    texts: list[bytes]
    bytes_at: list[int]
    unknown: int
    merges: bool
    edges: dict[int, tuple[list, list]] = field(default_factory=dict)
    fits: dict[int, bool] = field(default_factory=dict)
    root: dict = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model file with the sentencepiece library."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, texts, bytes_at = {}, [], [-1] * 256
        size = model.get_piece_size()
        for k in range(size):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                bytes_at[int(piece[3:5], 16)] = k
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(k) or model.is_unknown(k):
                texts.append(b"")
            else:
                ids[piece] = k
                texts.append(piece.replace(MARK, " ").encode())
        scores = [model.get_score(k) for k in range(size)]
        normal = [scores[k] for k in ids.values() if scores[k] > -1e8]
        merges = all(score == round(score) for score in normal)  # a byte-pair vocabulary numbers its merges
        return cls(ids, scores, texts, bytes_at, model.unk_id(), merges)

    def __post_init__(self) -> None:
        self.names = {k: piece for piece, k in self.ids.items()}

    def merge_rank(self, piece: str) -> float:
        """When merging forms ``piece``: lower is earlier; never for what is no piece."""
        return -self.scores[self.ids[piece]] if piece in self.ids else NEVER

    def tree(self) -> dict:
        """The pieces as a trie of characters; a node holds its own piece under the empty string."""
        if not self.root:
            for piece, k in self.ids.items():
                node = self.root
                for character in piece:
                    node = node.setdefault(character, {})
                node[""] = k
        return self.root

    def spelled(self, character: str) -> tuple[int, ...]:
        """Byte pieces of a character outside the vocabulary, or the unknown piece."""
        found = tuple(self.bytes_at[b] for b in character.encode())
        return (self.unknown,) if -1 in found else found


def _edge_pieces(vocabulary: Vocabulary, piece: int) -> tuple[list, list]:
    """The pieces at the left and at the right end of ``piece`` while it is merged, with the merge that ends each.

    Both are empty for a piece that merging its characters does not give.
    """
    if piece not in vocabulary.edges:
        parts = list(vocabulary.names[piece])
        left, right = [(parts[0], NEVER)], [(parts[-1], NEVER)]
        while len(parts) > 1:
            merges = [(vocabulary.merge_rank(a + b), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, k = min(merges)
            if rank == NEVER:
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            if k == 0:
                left[-1:] = [(left[-1][0], rank), (parts[0], NEVER)]
            if k == len(parts) - 1:
                right[-1:] = [(right[-1][0], rank), (parts[-1], NEVER)]
        vocabulary.edges[piece] = (left, right) if len(parts) == 1 else ([], [])
    return vocabulary.edges[piece]


def _stay_apart(vocabulary: Vocabulary, before: int, piece: int) -> bool:
    """Whether merging leaves ``before`` (-1: a text's start or a spelled character) and ``piece`` side by side."""
    left = _edge_pieces(vocabulary, piece)[0]
    if before < 0 or not left:
        return bool(left)
    right = _edge_pieces(vocabulary, before)[1]
    i = j = 0
    while True:
        (a, a_ends), (b, b_ends) = right[i], left[j]
        rank = vocabulary.merge_rank(a + b)
        if rank < a_ends and rank <= b_ends and rank < NEVER:
            return False
        if a_ends == b_ends == NEVER:
            return True
        if a_ends <= b_ends:
            i += 1
        else:
            j += 1


def segment_words(words: list[str], vocabulary: Vocabulary) -> Iterator[tuple[int, ...]]:
    """Ids of each of the sorted ``words``, sharing the forward states of common prefixes.

    The state of a prefix is its ids, its last piece, its score, and the pieces that
    may still end further on, longest first, as nodes of the vocabulary's trie.
    """
    tree, fits, scores, merges = vocabulary.tree(), vocabulary.fits, vocabulary.scores, vocabulary.merges
    size, least = len(scores), min(scores, default=0.0) - 10
    ids, last, total, open_pieces = [()], [-1], [0.0], [[(0, tree)]]
    previous = ""
    for word in words:
        shared, most = 0, min(len(word), len(previous))
        while shared < most and word[shared] == previous[shared]:
            shared += 1
        del ids[shared + 1 :], last[shared + 1 :], total[shared + 1 :], open_pieces[shared + 1 :]
        end = shared
        for character in word[shared:]:
            end += 1
            going, best, score = [], None, 0.0
            for start, node in open_pieces[-1]:
                node = node.get(character)
                if node is None:
                    continue
                going.append((start, node))
                piece = node.get("")
                if piece is None or (merges and best is not None):
                    continue
                if merges:
                    before = last[start]
                    apart = fits.get(before * size + piece)
                    if apart is None:
                        apart = fits[before * size + piece] = _stay_apart(vocabulary, before, piece)
                    if apart:
                        best = start, piece
                elif best is None or total[start] + scores[piece] > score:
                    best, score = (start, piece), total[start] + scores[piece]
            if best is None:
                ids.append(ids[-1] + vocabulary.spelled(character))
                last.append(-1)
                total.append(total[-1] + least)
            else:
                ids.append(ids[best[0]] + (best[1],))
                last.append(best[1])
                total.append(score)
            going.append((end, tree))
            open_pieces.append(going)
        yield ids[-1]
        previous = word


def encode_words(words: list[str], vocabulary: Vocabulary) -> list[tuple[int, ...]]:
    """Ids of distinct marked words, each any number of marks followed by other characters or none.

    Merges of marks rank behind all others, so the last mark is settled with its word
    first, and those left over form the longest pieces from the left.
    """
    plain = sorted(word for word in words if word[:2] != MARK * 2 and word != MARK)
    encoded = dict(zip(plain, segment_words(plain, vocabulary)))
    if len(plain) < len(words):
        others = [word for word in words if word not in encoded]
        cores = sorted({MARK + core for word in others if (core := word.lstrip(MARK))})
        cores = dict(zip(cores, segment_words(cores, vocabulary)))
        runs = sorted((len(p) for p in vocabulary.ids if not p.strip(MARK)), reverse=True)
        alone = vocabulary.spelled(MARK) if MARK not in vocabulary.ids else (vocabulary.ids[MARK],)
        for word in others:
            core = word.lstrip(MARK)
            marks, rest, ids = len(word) - len(core), cores[MARK + core] if core else (), ()
            if rest[: len(alone)] == alone:
                rest = rest[len(alone) :]
            elif rest:
                marks -= 1
            while marks:
                run = next((n for n in runs if n <= marks), 0)
                ids += (vocabulary.ids[MARK * run],) if run else alone
                marks -= run or 1
            encoded[word] = ids + rest
    return [encoded[word] for word in words]


class Encoder:
    """Encodes columns of texts in one task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[int, tuple[int, ...]] = {}
        pairs = {pair for piece in vocabulary.ids for pair in zip(piece.replace(MARK, " "), piece.replace(MARK, " ")[1:])}
        self.parts = np.zeros((256, 256), bool)  # ASCII characters that no piece holds side by side
        self.parts[:128, :128] = True
        for a, b in pairs:
            if a < "\x80" and b < "\x80":
                self.parts[ord(a), ord(b)] = False
        self.parts[0x20, 0x20] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text."""
        data, offsets = text_buffer(pc.replace_substring(texts, MARK, " "))
        full = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[full], 0x20)  # every text starts with a mark
        offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        opens = np.append(data[:1] == 0x20, self.parts[data[:-1], data[1:]])[: len(data)]
        opens[1:] &= data[:-1] != 0x20  # marks stay with what follows
        opens[1:] |= (data[1:] == 0x20) & (data[:-1] != 0x20)
        opens[offsets[:-1][full]] = True
        starts = np.flatnonzero(opens)
        words = Words(data, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets))
        names, at, which = np.unique(word_names(words), return_index=True, return_inverse=True)
        ids = self._ids(names.tolist(), words, at)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum())
        begins = np.cumsum(sizes) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        source = np.arange(ends[-1]) + np.repeat(begins[which] - ends[:-1], sizes[which])
        return pa.ListArray.from_arrays(ends[words.first].astype(np.int32), flat[source])

    def _ids(self, names: list[int], words: Words, at: np.ndarray) -> list[tuple[int, ...]]:
        if len(self.known) > MEMORY_WORDS:
            self.known.clear()
        raw, known = words.data.tobytes(), self.known
        spans = zip(names, words.starts[at].tolist(), words.ends[at].tolist())
        new = [(name, raw[start:end]) for name, start, end in spans if name not in known]
        texts = b"\0\n".join(text for _, text in new).decode().replace(" ", MARK).split("\0\n") if new else []
        if len(texts) != len(new):  # a text holds the separator
            texts = [text.decode().replace(" ", MARK) for _, text in new]
        known.update(zip((name for name, _ in new), encode_words(texts, self.vocabulary)))
        return [known[name] for name in names]


def decode_pieces(ids: pa.Array, vocabulary: Vocabulary) -> list[str]:
    """The text of each list of ids."""
    sizes = np.array([len(text) for text in vocabulary.texts], np.int64)
    flat, begins = np.frombuffer(b"".join(vocabulary.texts), np.uint8), np.cumsum(sizes) - sizes
    pieces = ids.flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes[pieces])])
    source = np.arange(ends[-1]) + np.repeat(begins[pieces] - ends[:-1], sizes[pieces])
    text = flat[source].tobytes()
    cuts = ends[np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])].tolist()
    return [text[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(cuts[:-1], cuts[1:])]


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``tokens``, and whether decoding gives back the text, ``exact``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                texts = part.column("text").fill_null("")
                tokens = encoder.encode(texts)
                exact = pc.equal(pa.array(decode_pieces(tokens, vocabulary), texts.type), texts)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "tokens": tokens, "exact": exact})

    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return documents.mapInArrow(encode, "doc_id long, tokens array<int>, exact boolean")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``tokens``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = decode_pieces(part.column("tokens"), vocabulary)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "tokens").mapInArrow(decode, "doc_id long, text string")


def default_vocabulary() -> Vocabulary:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every stored document's whole text."""
    encoded = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_vocabulary())
    return encoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", "exact")
