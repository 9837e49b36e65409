"""Corpus operators against plain computations on small made-up texts, odd rows included."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from queuelens.llm import line_quality, line_runs, mixing, near_duplicates, nearest, passages, pieces, shards, toxicity, url_trust

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _texts():
    """Made-up texts: random words, copies, near copies, repeated lines, and odd ones."""
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "Blue", "é", "tree,", "runs.", "x"]) + str(rng.randint(0, 40))
    texts = ["\n".join(" ".join(word() for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    near = texts[3].split(" ")
    near[len(near) // 2] = "changed"
    shared = " ".join(word() for _ in range(25))
    texts += [texts[3], texts[3], " ".join(near), texts[5].upper(), texts[7] + "\n" + texts[8], "a a a a " * 12]
    texts += [f"{word()} {shared} {word()}" for _ in range(4)]
    return texts + [None, "", " \n\t", "one", "one", "a b c", "word " * 3000, "\n\nx\n\nx\n\n"]


@pytest.fixture(scope="module")
def rows():
    return [(k * 3 % 101, text, "en", None if k % 7 == 0 else f"s{k % 3}", 1) for k, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _words(text):
    return WORD.findall(text or "")


def test_passages_match_brute_force(documents, rows):
    first, expected = {}, set()
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words, gone = _words(text), set()
        for start in range(len(words) - 19):
            if first.setdefault(tuple(words[start : start + 20]), (doc_id, start)) != (doc_id, start):
                gone |= set(range(start, start + 20))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected.add((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert set(map(tuple, passages.drop_repeated_passages(documents).collect())) == expected


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_windows_do_not_depend_on_batches(keep_first):
    rng = random.Random(3)
    rows = sorted((rng.randint(0, 9), d := rng.randint(0, 3), d, rng.randint(0, 2)) for _ in range(60))
    places = {w: {r[1:] for r in rows if r[0] == w} for w, *_ in rows}
    expected = [r for r in rows if len(places[r[0]]) > 1 and not (keep_first and r[1:] == min(places[r[0]]))]
    for size in (1, 2, 7, 60):
        batches = [
            pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[k : k + size])], ["window", "doc_id", "doc", "start"])
            for k in range(0, len(rows), size)
        ]
        found = [tuple(r.values()) for b in passages.repeated(iter(batches), keep_first) for r in b.to_pylist()]
        assert sorted(found) == expected


def _sets(rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for doc_id, text, *_ in rows:
        words = _words((text or "").translate(lower))
        yield doc_id, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [16, 1])
def test_near_duplicates_match_brute_force(documents, rows, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "LEADERS", block)
    sets = dict(_sets(rows))
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates.near_duplicate_groups(documents).collect()
    assert sorted(map(tuple, found)) == [(k, len(sets[k]), group[k]) for k in sorted(sets)]


def test_line_runs_keep_first_copies_and_other_columns(spark):
    rows = [(2, "a\nb\nc\nd", "x"), (1, "a\nb\nz", "y"), (3, None, None), (4, "", ""), (5, "a\nc\nb", "x"), (6, "c\n\nd\n", "x")]
    cut = line_runs.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, n_lines string"))
    found = {r.row.doc_id: (r.n_lines, r.n_deleted, r.row.text, r.row.n_lines) for r in cut.collect()}
    assert found == {
        1: (3, 0, "a\nb\nz", "y"),
        2: (4, 2, "c\nd", "x"),
        3: (0, 0, None, None),
        4: (0, 0, "", ""),
        5: (3, 0, "a\nc\nb", "x"),
        6: (2, 2, "\n", "x"),
    }


def test_single_lines_go_from_later_places_unless_tiny(spark):
    long, short = "one two three four five", "one two three four"
    rows = [(1, f"a\n{long}\nb\n{short}"), (2, f"c\n{long}\nd\n{short}\ne"), (3, long), (4, f"{long} six\n{short}")]
    cut = line_runs.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.row.doc_id: (r.n_deleted, r.row.text) for r in cut.collect()}
    assert found == {1: (0, rows[0][1]), 2: (1, f"c\nd\n{short}\ne"), 3: (1, ""), 4: (0, rows[3][1])}


def test_line_quality_measures_and_verdicts(spark):
    prose = " ".join(f"word{k}" for k in range(60)) + "."
    texts = [prose, prose + "\nHome | News | Shop | Help", "a | b | c | d\n" * 30, "go go go " * 40 + ".", None, "x\nx\n\ny #"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in line_quality.clean_lines(rows, with_text=True).collect()}
    assert [found[k].kept for k in range(6)] == [True, True, False, False, False, False]
    assert found[1].clean_text == prose + "\n"
    assert tuple(found[5])[1:8] == (4, 4, 1, 1, 0, True, False)
    assert found[3].n_repeat_words == 120


def test_menus_with_separators_beyond_ascii_fail(spark):
    menus = ["Home » News » Shop »", "Home • News • Shop • Help.", "Home · News · Shop · Help."]
    lines = [*menus, "« Oui », « non », « merci »."]
    found = line_quality.clean_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert [r.n_failed_lines for r in sorted(found)] == [1, 1, 1, 0]


def test_shards_keep_copies_together_and_fill_slots(documents, rows):
    found = shards.assign_shards(documents, 5).collect()
    assert len(found) == len(rows)
    assert len({(r.text_crc32, r.shard) for r in found}) == len({r.text_crc32 for r in found})
    slots = sorted((r.shard, r.slot) for r in found)
    assert slots[0] == (0, 0)
    assert all(b == (a[0], a[1] + 1) or b == (a[0] + 1, 0) for a, b in zip(slots, slots[1:]))


def test_smallest_capacity_is_the_smallest():
    rng = random.Random(1)
    for _ in range(50):
        sizes = [rng.randint(0, 9) for _ in range(rng.randint(1, 8))]
        cuts = itertools.combinations_with_replacement(range(len(sizes) + 1), 2)
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a, b in cuts)
        assert shards.smallest_capacity(sizes, 3)[0] == best


def test_mix_meets_its_targets(documents):
    found = mixing.mix_sources(documents, (3, 1, 2)).collect()
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.times * r.size for r in own) - own[0].target) <= 1
        assert own[0].target <= 2 * own[0].source_size and max(r.times for r in own) <= 2


@pytest.mark.parametrize("lengths, best", [((89_999, 90_000, 90_001), 90_001), ((60_000, 99_000), 99_000), ((40_000, 70_000, 59_999), 99_999)])
def test_long_documents_fill_a_budget(lengths, best):
    for seed in range(5):
        taken = mixing.fit_budget(dict.fromkeys(lengths, 1), 100_000, seed)
        assert sum(length * n for length, n in taken.items()) == best


def test_documents_without_an_id_stay(spark):
    rows = [(1, "a b c", "x"), (None, "d e f g", "x"), (None, "h", None), (2, "a b c", "x"), (None, None, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert set(map(tuple, near_duplicates.drop_near_duplicates(documents).collect())) == {*rows[:3], rows[4]}
    assert sorted(map(str, mixing.repeat_documents(documents, (1,), 2).collect())) == sorted(
        str(row) for row in documents.collect() for _ in range(2 if row.text else 1)
    )


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {k: (rng.integers(-2, 3, 4) / 4).tolist() for k in range(90)}
    odd = [(200, None), (201, [0.1, None, 0.0, 0.0]), (202, [float("nan")] * 4), (220, [0.0] * 3)]
    found = nearest.top_scores(spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 7)
    whole = {k: np.floor(64 * np.array(v)) for k, v in vectors.items()}
    expected = set()
    for q in range(0, 90, 20):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:7]
        expected |= {(q, place, k, -score) for place, (score, k) in enumerate(best, 1)}
    assert set(map(tuple, found.collect())) == expected


def test_url_rules_and_trust(spark):
    urls = ["http://a.Good.org/x", "http://b.net/1", "http://bad.com/de/1?q", "http://c.net", None, "none", "http://d.net#x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([(urls[0], urls[1]), (urls[3], urls[2])], "from_url string, to_url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(pages, links, url_trust.PAGE_RULES).collect()}
    assert found == {
        0: ("a.good.org", "/x", "org/", "allow"),
        1: ("b.net", "/1", None, "allow"),
        2: ("bad.com", "/de/1", "com/de/", "block"),
        3: ("c.net", "", None, "block"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("d.net", "", None, "allow"),
    }


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    urls = [*(f"http://h{k}.net" for k in range(21)), "http://bad.com/de/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame(list(zip(urls, urls[1:])), "from_url string, to_url string")
    found = url_trust.judge_urls(pages, links, url_trust.PAGE_RULES).collect()
    assert {(r.verdict, r.trust_share) for r in found} == {("block", 0.0)}


def test_pieces_match_the_library_and_round_trip():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdetin  \nsoru.,'ABé的\U0001f600") for _ in range(rng.randint(0, 70))) for _ in range(500)]
    texts += [t for t in _texts() if t is not None] + [" " * 50, "x" * 2000]
    vocabulary = pieces.Vocabulary.load(path)
    found = pieces.Encoder(vocabulary).encode(pa.array(texts))
    assert found.to_pylist() == library.encode(texts)
    assert pieces.decode_pieces(found, vocabulary) == texts


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = toxicity.score_documents(spark, folder).filter("held_out").join(labels.filter("toxic is not null"), "doc_id")
    right, n = held.agg(F.count_if(F.col("toxic") == F.col("predicted")), F.count("*")).first()
    assert right >= 0.95 * n


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        passages.drop_repeated_passages(none),
        near_duplicates.near_duplicate_groups(none),
        line_runs.drop_repeated_runs(none),
        line_quality.clean_lines(none),
        shards.assign_shards(none, 4),
        mixing.mix_sources(none, (1, 2)),
        nearest.top_scores(vectors, F.col("vec_id") % 20 == 0),
        toxicity.score_toxicity(none, toxicity.fit_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"))),
    ):
        assert result.count() == 0
