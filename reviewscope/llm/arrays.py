"""Whole columns of text as numpy arrays: their bytes, and the words in them with 64-bit hashes.

The functions run inside Spark tasks, on one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and the offset of each text (and of the end)."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, at, data = texts.buffers()
    width = 8 if wide else 4
    offsets = np.frombuffer(at, np.int64 if wide else np.int32, len(texts) + 1, texts.offset * width).astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text_at: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``size`` bytes of text each; a longer text is a piece of its own."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text_at))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15  # any odd number will do


@cache
def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; ``base`` must be odd."""
    return _powers(base, 1 << max(n - 1, 1).bit_length())[:n]


@cache
def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with ``fold_case`` A to Z have those of a to z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


class Words(NamedTuple):
    """The words of several texts, in order: row of the text, first byte, byte after the last, hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


_BREAKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words between spaces, tabs and line breaks, hashed with A to Z lower-cased."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    inside = ~_BREAKS[data]
    before = np.empty(n, bool)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, inside[1:]
    inner = offsets[(offsets > 0) & (offsets < n)]
    before[inner], after[inner - 1] = False, False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(byte_values(True)[data] * powers(_BASE, n), out=total[1:])
    inverse = pow(_BASE, -1, 1 << 64)
    value = mixed((total[end] - total[start]) * powers(inverse, n)[start] + (end - start).astype(np.uint64))
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, end, value)
