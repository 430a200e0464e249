"""Words of whole Arrow text columns as 64-bit hashes, computed on the UTF-8 bytes.

A word is a maximal run of bytes that a table doesn't mark as separators. ASCII
capitals count as their lower-case letters. All separators are ASCII, so a run
never splits a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _separators(is_separator) -> np.ndarray:
    return np.array([is_separator(b) for b in range(256)])


#: Words end at ASCII white space only.
WHITE_SPACE = _separators(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: Words hold ASCII letters, digits and everything beyond ASCII.
NOT_ALPHANUMERIC = _separators(lambda b: b < 0x80 and not chr(b).isalnum())


@dataclass(frozen=True)
class Words:
    """The words of a column: a hash and a length in bytes each, and where each row's words begin (one entry more than rows)."""

    hashes: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray | None = None

    @property
    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    x = x.astype(np.uint64)
    for shift, factor in zip((30, 27), _FACTORS):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mixed(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offset in them; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(offsets):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes of its column ``text``, or one longer row."""
    offsets = text_bytes(batch["text"])[1]
    cuts = (np.flatnonzero(np.diff(offsets[:-1] // size)) + 1).tolist()
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


def words(column: pa.Array, separators: np.ndarray) -> Words:
    """All words of a text column, in order. Memory beyond the result is bounded by ``CHUNK``, or one longer word."""
    data, offsets = text_bytes(column)
    row_starts, hashes, starts, sizes, at = np.unique(offsets), [], [], [], 0
    while at < len(data):
        end = _word_end(data, row_starts, min(at + CHUNK, len(data)), separators)
        found, where, size = _chunk_words(data[at:end], row_starts, at, separators)
        hashes.append(found)
        sizes.append(size)
        starts.append(where + at)
        at = end
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int32))
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets), np.concatenate(sizes))


def _word_end(data: np.ndarray, row_starts: np.ndarray, at: int, separators: np.ndarray) -> int:
    """The first place from ``at`` on that is not within a word."""
    limit = row_starts[np.searchsorted(row_starts, at)] if at < len(data) else len(data)
    while at < limit:
        gaps = np.flatnonzero(separators[data[at : min(at + 4096, limit)]])
        if len(gaps):
            return at + int(gaps[0])
        at = min(at + 4096, limit)
    return int(at)


def _chunk_words(data: np.ndarray, row_starts: np.ndarray, at: int, separators: np.ndarray):
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = row_starts[np.searchsorted(row_starts, at + 1) : np.searchsorted(row_starts, at + len(data))] - at
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    size = max(CHUNK, 1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * _powers(_BASE, size)[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * _powers(pow(_BASE, -1, 1 << 64), size)[start]), start, (end - start).astype(np.int32)


def shingles(found: Words, n: int) -> Words:
    """Hashes of every ``n`` consecutive words of a row; a row of fewer, but not none, has its whole sequence as one."""
    counts = np.diff(found.rows)
    kept = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    rows = np.concatenate(([0], np.cumsum(kept)))
    at = np.arange(rows[-1]) + np.repeat(found.rows[:-1] - rows[:-1], kept)
    length = np.repeat(np.minimum(counts, n), kept)
    out = length.astype(np.uint64)
    for k in range(n):
        there = k < length
        word = found.hashes[np.minimum(at + k, max(len(found.hashes) - 1, 0))] if len(at) else out
        out = np.where(there, mixed(out * np.uint64(_FACTORS[0]) + word), out)
    return Words(out, rows)
