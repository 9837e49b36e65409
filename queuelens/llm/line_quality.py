"""Line-first cleaning: judge each line, drop the failures, reject texts that lose too much.

A line with words fails when it

* does not end like a sentence (no terminal mark), or is mostly exclamation marks or symbols;
* reads like navigation: several separators such as ``|`` or ``>`` between few words;
* is short and holds a stock phrase of web pages (cookies, privacy policy, ...).

Before that, a base test rejects texts of under 50 words and texts where more
than half of the words lie in three-word windows found twice or more.

A null text counts as an empty one; both have no words and are rejected.  Very
long texts are judged whole.  Repeated rows are judged separately, alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from queuelens.llm.words import SPACE, Words, joined, run_names, split_words, text_buffer, text_slices, word_names

#: Symbols rare in prose.
SYMBOLS = "#*$%&|<>"

#: Last characters of a complete line, closing quotes and brackets included.
TERMINAL_MARKS = ".!?:;…。！？؟।\"'”’»)]"

#: Marks that separate the entries of menus and tables.
SEPARATORS = "|>/\\•·»"

#: Phrases of page furniture, matched in lower case.
BOILERPLATE = (
    "all rights reserved",
    "cookie",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign in",
    "sign up",
    "subscribe to",
    "terms of service",
    "terms of use",
)


@dataclass(frozen=True)
class Rules:
    """Thresholds of the base test and of the line rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_shouts_per_word: float = 0.5
    max_symbols_per_word: float = 0.3
    min_separators: int = 3
    max_words_per_separator: float = 4.0
    max_boilerplate_words: int = 15
    max_lost_share: float = 0.5


RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_lines long, n_failed_lines long, n_lost_words long"
)


def clean_lines(documents: DataFrame, rules: Rules = Rules(), with_text: bool = False) -> DataFrame:
    """Measures, verdict and, with ``with_text``, the cleaned text (null when rejected) of each document."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, text = judge_texts(part.column("text"), rules)
                columns = {"doc_id": part.column("doc_id"), **found}
                if with_text:
                    columns["clean_text"] = text
                yield pa.RecordBatch.from_pydict(columns)

    rows = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(judge, RESULT + ", clean_text string" * with_text)


def judge_texts(texts: pa.Array, rules: Rules) -> tuple[dict[str, np.ndarray], pa.Array]:
    """Columns of the result for a few texts, and their cleaned texts."""
    data, offsets = text_buffer(texts)
    words = split_words(texts)
    n_words = words.counts()
    text_of_word = np.repeat(np.arange(len(texts)), n_words)
    per_text = lambda flags: np.diff(_running(flags)[offsets])

    lines, text_of_line = _lines(data, offsets)
    line_words = np.diff(np.searchsorted(words.starts, np.append(lines.starts, len(data))))
    again = _repeated_lines(lines, text_of_line, line_words)
    failed = _failed_lines(data, lines, line_words, rules)
    lost = np.bincount(text_of_line[failed], line_words[failed], len(texts)).astype(np.int64)
    repeats = _repeated_words(words, text_of_word, len(texts))
    base_failed = (n_words < rules.min_words) | (100 * repeats > rules.max_repeat_percent * n_words)
    kept = ~base_failed & (lost <= rules.max_lost_share * n_words)
    found = {
        "n_words": n_words,
        "word_chars": per_text(((data & 0xC0) != 0x80) & ~SPACE[data]),
        "n_symbols": per_text(_any_of(SYMBOLS, data)),
        "n_dup_lines": np.bincount(text_of_line[again], minlength=len(texts)),
        "n_repeat_words": repeats,
        "base_failed": base_failed,
        "kept": kept,
        "n_lines": np.bincount(text_of_line[line_words > 0], minlength=len(texts)),
        "n_failed_lines": np.bincount(text_of_line[failed], minlength=len(texts)),
        "n_lost_words": lost,
    }
    return found, _without(data, offsets, lines, failed, kept)


def _running(values: np.ndarray) -> np.ndarray:
    """Sum of all entries before each position, and of all."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _any_of(characters: str, data: np.ndarray) -> np.ndarray:
    """The bytes of UTF-8 ``data`` at which one of ``characters`` begins."""
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters if ord(c) < 128]] = True
    found = table[data]
    for first, *rest in (c.encode() for c in characters if ord(c) >= 128):
        at = np.flatnonzero(data == first)
        for k, byte in enumerate(rest, 1):
            at = at[data[at + k] == byte]
        found[at] = True
    return found


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """Byte spans of all lines, without their newline, and the text each belongs to."""
    newlines = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], newlines + 1]), kind="stable")
    text_of_line = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(newlines, offsets)) + 1)
    ends = np.sort(np.concatenate([newlines, offsets[1:]]), kind="stable")
    return Words(data, starts, ends, np.zeros(0, np.int64)), text_of_line


def _repeated_lines(lines: Words, text_of_line: np.ndarray, line_words: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    again = np.zeros(len(lines.starts), bool)
    full = np.flatnonzero(line_words)
    if len(full):
        names = word_names(Words(lines.data, lines.starts[full], lines.ends[full], lines.first))
        order = np.lexsort((full, names, text_of_line[full]))
        same = (np.diff(names[order].view(np.int64)) == 0) & (np.diff(text_of_line[full][order]) == 0)
        again[full[order[1:][same]]] = True
    return again


def _repeated_words(words: Words, text_of_word: np.ndarray, n_texts: int) -> np.ndarray:
    """Words of each text that lie in a three-word window found twice or more in it."""
    windows = run_names(word_names(words), 3)
    if not len(windows):
        return np.zeros(n_texts, np.int64)
    inside = np.flatnonzero(text_of_word[2:] == text_of_word[:-2])
    keys = joined(windows[inside], text_of_word[inside].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = inside[order[np.append(same, False) | np.insert(same, 0, False)]]
    covered = np.zeros(len(text_of_word), bool)
    for k in range(3):
        covered[twice + k] = True
    return np.bincount(text_of_word[covered], minlength=n_texts)


def _failed_lines(data: np.ndarray, lines: Words, line_words: np.ndarray, rules: Rules) -> np.ndarray:
    """Lines that fail a rule of punctuation, navigation or boilerplate."""
    count = lambda characters: (total := _running(_any_of(characters, data)))[lines.ends] - total[lines.starts]
    shouts = count("!")
    symbols = count(SYMBOLS)
    separators = count(SEPARATORS) - np.minimum(count("«"), count("»"))  # a pair of these is a quotation
    failed = shouts > rules.max_shouts_per_word * line_words
    failed |= symbols > rules.max_symbols_per_word * line_words
    failed |= (separators >= rules.min_separators) & (line_words <= rules.max_words_per_separator * separators)
    phrase = re.compile("|".join(map(re.escape, BOILERPLATE)))
    raw = data.tobytes()
    marks = tuple(mark.encode() for mark in TERMINAL_MARKS)
    for k in np.flatnonzero(~failed & (line_words > 0)):
        start, end = lines.starts[k], lines.ends[k]
        if not raw[max(start, end - 8) : end].rstrip().endswith(marks) and not raw[start:end].rstrip().endswith(marks):
            failed[k] = True
        elif line_words[k] <= rules.max_boilerplate_words:
            failed[k] = phrase.search(raw[start:end].decode().lower()) is not None
    return failed & (line_words > 0)


def _without(data: np.ndarray, offsets: np.ndarray, lines: Words, failed: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each kept text without its failed lines, their newlines included."""
    change = np.zeros(len(data) + 2, np.int64)
    change[lines.starts[failed]] += 1
    np.subtract.at(change, np.minimum(lines.ends[failed] + 1, offsets[np.searchsorted(offsets, lines.ends[failed])]), 1)
    stay = np.cumsum(change[: len(data)]) == 0
    sizes = _running(stay)[offsets]
    full = pa.LargeStringArray.from_buffers(len(kept), pa.py_buffer(sizes), pa.py_buffer(data[stay]))
    return pc.if_else(pa.array(kept), full, None).cast(pa.string())


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-first verdict and measures of every stored document."""
    return clean_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
