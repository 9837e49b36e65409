"""Alignment of two tokenizations against a plain reading with the vocabularies' own libraries."""

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from queuelens.llm import alignment

SCHEMA = "doc_id long, text string, n_a string"


def _texts():
    """Made-up texts: words, copies, runs of spaces, scripts without spaces, and odd ones."""
    rng = random.Random(8)
    parts = ["the ", "worth", "less ", "Überéaux", " naïve", "\n", "  ", "don't ", "2024", "你好世界", "\U0001f600", "\t", ". ", "ing ", "re"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(80)]
    texts += [texts[0], None, "", " ", "\n", "a", "under▁score", "<|endoftext|> is text", "</s><s>", "x" * 3000, "é", "\0 nul", "a\x85b  c　d"]
    return texts + [" ".join(texts[:20]) * 5]


def _plain(texts, folder):
    """Every pair of overlapping tokens, found by their byte ranges."""
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {c: k for k in range(256) for c in [_letter(k)]}
    counts, rows = Counter(), []
    for text in texts:
        sides = []
        if text:
            ids = a.encode(f" {text}", add_special_tokens=False).ids
            sides.append([(k, bytes(byte_of[c] for c in a.id_to_token(k))) for k in ids])
            piece = lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
            sides.append([(k, piece(k)) for k in b.encode(text)])
        if not text or any(b"".join(x for _, x in side) != f" {text}".encode() for side in sides):
            rows.append(None)
            continue
        spans = []
        for side in sides:
            end = 0
            spans.append([(k, end, end := end + len(x)) for k, x in side])
        links = [(x, y) for x, s, t in spans[0] for y, u, v in spans[1] if s < v and u < t]
        ends = sorted({t for *_, t in spans[0]} & {v for *_, v in spans[1]})
        groups = ["|".join(",".join(str(k) for k, _, t in side if low < t <= high) for side in spans) for low, high in zip([0, *ends], ends)]
        counts.update(links)
        rows.append((len(spans[0]), len(spans[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    for row in rows:
        if row is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            links = row[3]
            yield *row[:3], len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), row[4]


def _letter(byte):
    """How the byte-level vocabulary writes a byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return chr(byte) if byte in plain else chr(256 + sum(k not in plain for k in range(byte)))


@pytest.fixture(scope="module")
def tokens():
    return alignment.default_tokenizers()


def test_alignment_matches_byte_ranges(spark, tokens, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE_BYTES", 1 << 11)
    texts = _texts()
    rows = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(rows, tokens).collect()}
    assert found == dict(enumerate(_plain(texts, os.environ["TOKENIZER_DIR"])))


def test_results_do_not_depend_on_memory_or_parts(tokens, monkeypatch):
    texts = pa.array(_texts())
    whole = alignment.Aligner(tokens).align(texts)
    monkeypatch.setattr(alignment, "MEMORY_WINDOWS", 3)
    aligner = alignment.Aligner(tokens)
    parts = [aligner.align(texts.slice(k, 7)) for k in range(0, len(texts), 7)]
    for name in ("n_a", "n_groups", "n_links", "groups_sha256"):
        assert [x for part in parts for x in part[name]] == list(whole[name])


def test_repeated_rows_and_empty_tables(spark, tokens):
    rows = spark.createDataFrame([(1, "a b", ""), (1, "a b", ""), (None, "a b", ""), (2, None, "")], SCHEMA)
    found = alignment.align_tokens(rows, tokens).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in found) == [(0, 2, 6), (1, 2, 6), (1, 2, 6), (2, 0, 0)]
    assert alignment.align_tokens(rows.limit(0), tokens).count() == 0
