"""Context-tree scores against the recursive definition, and as a probability."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuelens.llm import context_tree

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, score string"


def _texts():
    """Made-up texts, with copies and odd ones."""
    rng = random.Random(6)
    word = lambda: rng.choice(["the", "of", "Blue", "é", "tree,", "runs.", "x"]) + str(rng.randint(0, 4))
    texts = ["  ".join(word() for _ in range(rng.randint(1, 12))) + rng.choice(["", "\n", " \t"]) for _ in range(40)]
    return texts + [texts[0], None, "", " \n", "Z", "\0 a", "unseen ЖЖ words", "a b " * 300]


def _plain_scores(texts, training):
    """The definition, node by node: counts, weighted probabilities and mixtures in Python dictionaries."""
    depth, end = context_tree.DEPTH, bytes([context_tree.END])
    words = [[*WORD.findall((t or "").translate(FOLD)), None] for t in texts]
    coded = [b"".join(w.encode() + b" " for w in ws[:-1]) + end for ws in words]
    counts = defaultdict(lambda: [0, 0])

    def choices(code):
        for k, byte in enumerate(code):
            context = (end * depth + code)[k : k + depth]
            for bit in range(8):
                yield context, (bit, byte >> (8 - bit)), byte >> (7 - bit) & 1

    for k in training:
        for context, choice, bit in choices(coded[k]):
            for d in range(depth + 1):
                counts[context[depth - d :], choice][bit] += 1
    children = defaultdict(list)
    for context, choice in counts:
        if context:
            children[context[1:], choice].append((context, choice))
    own = lambda n: math.lgamma(n[0] + 0.5) + math.lgamma(n[1] + 0.5) - 2 * math.lgamma(0.5) - math.lgamma(sum(n) + 1)
    weighted, longer = {}, {}
    for node in sorted(counts, key=lambda node: -len(node[0])):
        longer[node] = sum(weighted[c] for c in children[node])
        weighted[node] = own(counts[node]) if len(node[0]) == depth else float(np.logaddexp(own(counts[node]), longer[node])) - math.log(2)

    tokens = Counter(w for k in training for w in words[k])
    n, v = sum(tokens.values()), len(tokens)
    for k, code in enumerate(coded):
        score = 0.0
        for context, choice, bit in choices(code):
            chance = None
            for d in range(depth, -1, -1):
                node = context[depth - d :], choice
                if node in counts:
                    estimate = (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
                    share = 1 / (1 + math.exp(min(longer[node] - own(counts[node]), 700))) if chance is not None else 1
                    chance = estimate if chance is None else share * estimate + (1 - share) * chance
            score += math.log10(0.5 if chance is None else chance)
        base = sum(math.log10((tokens[w] + 1) / (n + v + 1)) for w in words[k])
        yield len(words[k]), sum(w in tokens for w in words[k]), n, pytest.approx(base), pytest.approx(score)


@pytest.mark.parametrize("divisor", [3, 1000])
def test_scores_match_the_definition(spark, divisor, monkeypatch):
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(context_tree, "TREE_ROWS", 50)
    texts = _texts()
    rows = spark.createDataFrame([(k + 1, text, "x") for k, text in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.doc_id - 1: tuple(r)[2:-1] for r in context_tree.score_texts(rows, F.col("doc_id") % divisor == 0).collect()}
    training = [k for k in range(len(texts)) if (k + 1) % divisor == 0]
    assert found == dict(enumerate(_plain_scores(texts, training)))


def test_chances_of_all_next_bytes_add_up_to_one(spark):
    rng = random.Random(2)
    contexts = [sum(rng.choice(b"abc ") << (8 * k) for k in range(context_tree.DEPTH)) for _ in range(40)]
    rows = [(context << 8 | byte, rng.choice([0, 0, 0, 1, 5])) for context in {*contexts} for byte in range(256)]
    found = context_tree.gram_scores(spark.createDataFrame(rows, "key long, n long"))
    sums = found.groupBy(F.shiftright("key", 8)).agg(F.sum(F.pow(F.lit(10.0), "value")))
    assert [r[1] for r in sums.collect()] == [pytest.approx(1)] * len({*contexts})


def test_held_out_texts_take_few_bits(spark, data_root):
    scored = context_tree.score_documents(spark, os.path.join(data_root, "sf0.01"))
    held_out, others = (scored.filter(f"held_out = {x} and n_tokens > 1").agg(F.avg("bits_per_byte")).first()[0] for x in ("true", "false"))
    assert others < held_out < 3  # single bytes alone take above 4


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b", ""), (1, "a b", ""), (None, "a b", ""), (2, None, "")], SCHEMA)
    found = context_tree.score_texts(rows, F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in found) == [(0, 3, 3, 10), (1, 3, 3, 10), (1, 3, 3, 10), (2, 1, 1, 10)]
    assert len({r.score for r in found}) == 2
    assert context_tree.score_texts(rows.limit(0), F.lit(True)).count() == 0
