"""Word and shingle hashes of whole Arrow string columns, computed with numpy inside tasks.

A text is treated as its UTF-8 bytes: A-Z are lower-cased and a word is a maximal
run of bytes that are not separators. Every word gets a 64-bit hash from one
cumulative sum over the column, so the cost per byte does not depend on how many
words there are. Null texts count as empty.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_WHITESPACE = np.zeros(256, bool)
_WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[:128] = [not chr(b).isalnum() for b in range(128)]
SEPARATORS = {"whitespace": _WHITESPACE, "punctuation": _PUNCTUATION}

_BASE = np.uint64(0x9E3779B97F4A7C15)


def once_per_process(key: str, build: Callable):
    """The value of ``build()``, made once in each Python worker and shared by the tasks it runs."""
    store = sys.__dict__.setdefault("_cinefactor_values", {})
    if key not in store:
        store[key] = build()
    return store[key]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_codes() -> np.ndarray:
    byte = np.arange(256)
    lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    return mix((lower + 1).astype(np.uint64) * _BASE)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2^64, and of its inverse."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    out = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@dataclass
class Words:
    """Words of consecutive texts: hashes, byte positions, and where each text's words begin.

    ``first[i]:first[i + 1]`` are the words of text i; ``start`` and ``end`` are
    positions in ``data``, the texts' joined bytes; text i begins at ``offset[i]``.
    """

    row: int
    data: np.ndarray
    offset: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1


def hash_words(data: np.ndarray, offset: np.ndarray, separators: np.ndarray, row: int = 0) -> Words:
    """Find and hash the words of texts that lie end to end in ``data``."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~separators[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = offset[1:-1]
    edge = edge[(edge > 0) & (edge < n)]
    begins[edge] = inside[edge + 1]
    ends[edge - 1] = inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    size = max(CHUNK_BYTES, 1 << max(n, 1).bit_length())
    up, down = once_per_process(f"powers {CHUNK_BYTES}", lambda: _powers(CHUNK_BYTES)) if size == CHUNK_BYTES else _powers(n)
    codes = once_per_process("letter codes", _letter_codes)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(row, data, offset, np.searchsorted(start, offset), start, end, hashes)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string column, and where each text begins (one more at the end)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offset = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offset[0]:offset[-1]], offset - offset[0]


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, joined bytes and offsets of a string column's texts, about a quarter of a megabyte at a time; a longer text is a chunk of its own."""
    data, offset = column_bytes(column)
    row = 0
    while row < len(offset) - 1:
        stop = int(np.searchsorted(offset, offset[row] + CHUNK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(offset) - 1)
        yield row, data[offset[row]:offset[stop]], offset[row:stop + 1] - offset[row]
        row = stop
    del data
    pa.default_memory_pool().release_unused()


def word_chunks(column: pa.Array, separators: str = "whitespace") -> Iterator[Words]:
    """Words of a string column, chunk by chunk."""
    for row, data, offset in text_chunks(column):
        yield hash_words(data, offset, SEPARATORS[separators], row)


def shingle_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of k consecutive word hashes, whatever text they belong to."""
    count = max(0, len(hashes) - k + 1)
    out = hashes[:count].copy()
    for j in range(1, k):
        out = mix(out * _BASE + hashes[j:j + count])
    return out


def shingle_sets(words: Words, k: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its k-word shingles.

    A text with fewer than k words has one shingle, its whole word sequence; a
    text without words has none.
    """
    runs = shingle_hashes(words.hashes, k)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= k:
            yield np.unique(runs[a:b - k + 1])
        elif b > a:
            yield mix(shingle_hashes(words.hashes[a:b], b - a) + np.uint64(b - a))
        else:
            yield runs[:0]
