"""Words of whole text columns as numpy arrays, read straight from Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words are named by 64-bit hashes that are the same in
every process, and runs of words by hashes of those, so that jobs can compare
passages without handling strings.  Nothing here loops over rows in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is handled alone.
CHUNK_BYTES = 4 << 20

#: Bytes of text whose words are named at once; it sets the size of the tables of powers.
NAMED_BYTES = 1 << 17

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_PRIME = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of consecutive texts: byte spans, and for each text its first word's index."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct integers in order; sorting is several times faster here than numpy's hash table."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of a run of words from the names of its two parts, in order."""
    return mix(left * np.uint64(_PRIME) + right)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` bytes of text, or one row."""
    _, offsets = text_buffer(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), batch.num_rows)
        yield batch.slice(row, end - row)
        row = end


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1])
    data = np.frombuffer(data, np.uint8)[int(offsets[0]) : size] if size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Find the words of every text; ``fold_case`` lower-cases A-Z."""
    data, offsets = text_buffer(texts)
    if fold_case:
        data = LOWER[data]
    if not data.size:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    inside = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(starts)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def word_names(words: Words) -> np.ndarray:
    """A 64-bit name for each word, equal for equal bytes."""
    names = np.empty(len(words.starts), np.uint64)
    word = 0
    while word < len(names):
        base = words.starts[word]
        end = max(int(np.searchsorted(words.ends, base + NAMED_BYTES, "right")), word + 1)
        starts, ends = words.starts[word:end] - base, words.ends[word:end] - base
        up, down = _powers(int(ends[-1]))
        total = np.zeros(int(ends[-1]) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[words.data[base : base + ends[-1]]] * up, out=total[1:])
        names[word:end] = mix((total[ends] - total[starts]) * down[starts])
        word = end
    return names


def run_names(names: np.ndarray, length: int) -> np.ndarray:
    """Names of all runs of ``length`` consecutive entries, by doubling; shorter than ``names``."""
    if len(names) < length:
        return names[:0]
    runs, done, power, size = None, 0, names, 1
    while True:
        if length & size:
            runs = power if runs is None else joined(runs[: len(power) - done], power[done:])
            done += size
        if done == length:
            return runs[: len(names) - length + 1]
        power = joined(power[:-size], power[size:])
        size *= 2


_power_tables: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, kept between calls."""
    if len(_power_tables[0]) < size:
        inverse = pow(_PRIME, -1, 2**64)
        for k, base in enumerate((_PRIME, inverse)):
            table = np.full(max(size, NAMED_BYTES), base, np.uint64)
            table[0] = 1
            _power_tables[k] = np.cumprod(table, dtype=np.uint64)
    return [table[:size] for table in _power_tables]


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = choose(values[:-size], values[size:]), 2 * size
    rest = width - size
    return choose(values[: len(values) - rest], values[rest:]) if rest else values
