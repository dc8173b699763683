"""Shared helpers for Arrow-batched text work: bounded row blocks, word and word-window hashes.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes are 64-bit polynomials over bytes (words) and over word hashes
(windows), computed for a whole block of rows at once with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD6E8FEB86659FD93
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_powers: dict[int, np.ndarray] = {}


def _power_table(step: int, size: int) -> np.ndarray:
    """step ** i modulo 2**64 for i below ``size``."""
    table = _powers.get(step)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), step, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if size <= BLOCK_BYTES + 1:
            _powers[step] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
    """Polynomial hash of codes[start:end] for every range, from one running sum."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power_table(step, len(codes) + 1)[: len(codes)], out=sums[1:])
    back = _power_table(pow(step, -1, 2**64), len(codes) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts])


@dataclass
class WordBlock:
    """The words of a block of texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``size`` consecutive words of one text, and its first word."""
        total = len(self.hashes)
        if total < size:
            return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        inside = np.ones(total - size + 1, dtype=bool)
        for back in range(1, size):
            cut = self.first[1:-1] - back
            inside[cut[(cut >= 0) & (cut < len(inside))]] = False
        at = np.flatnonzero(inside)
        return _range_hashes(self.hashes, at, at + size, _WORD_STEP), at

    def whole(self, rows: np.ndarray) -> np.ndarray:
        """Hash of the whole word sequence of each of the given texts."""
        return _range_hashes(self.hashes, self.first[rows], self.first[rows + 1], _WORD_STEP)


def row_blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text at most."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def words_of(texts: pa.Array, lower: bool = False) -> WordBlock:
    """Find and hash the words of every text; null counts as empty. ``lower`` folds A-Z."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, dtype=np.uint8)
    data, edges = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    size = len(data)
    inside = _IN_WORD[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = edges[(edges > 0) & (edges < size)]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data]
    hashes = _range_hashes(codes, starts, ends, _BYTE_STEP) if size else np.empty(0, dtype=np.uint64)
    return WordBlock(data, starts, ends, hashes, np.searchsorted(starts, edges))
