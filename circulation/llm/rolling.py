"""Vectorised fingerprints of words, shingles and windows over many texts at once.

Texts arrive as Arrow string columns. `slices` views them as one byte array
per few megabytes, so temporary arrays stay bounded whatever the batch holds
(one text longer than a slice is handled alone). Every fingerprint is a 64-bit
polynomial hash read off a prefix sum, which costs a few array operations per
symbol and no Python loop over rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


class Texts(NamedTuple):
    """Consecutive rows [first, last) of a batch: their bytes, and where each row's bytes begin."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The UTF-8 bytes of a string column in runs of rows of about `most` bytes. Null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    everything = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield Texts(first, last, everything[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64, a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of the base modulo 2^64."""
    step = np.full(n, base, np.uint64)
    step[:1] = 1
    return np.multiply.accumulate(step)


class Prefix:
    """Fingerprints of any stretch of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers(_BASE, len(codes)), out=self.sums[1:])
        self.down = _powers(_INVERSE, len(codes) + 1)

    def windows(self, size: int) -> np.ndarray:
        """The fingerprint of the `size` codes from each position on."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.down[:n])

    def spans(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The fingerprint of codes[start:stop], its length included."""
        return mix((self.sums[stop] - self.sums[start]) * self.down[start] + (stop - start).astype(np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[data]


class Words(NamedTuple):
    """The words of a slice: byte range, fingerprint, and the index of each text's first word."""

    start: np.ndarray
    stop: np.ndarray
    code: np.ndarray
    offsets: np.ndarray


def words(texts: Texts, data: np.ndarray | None = None) -> Words:
    """Split at ASCII white space (space, tab to carriage return). `data` may replace the bytes, as by a lower-cased copy."""
    data = texts.data if data is None else data
    inside = (data != 32) & ((data < 9) | (data > 13))
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    edges = texts.offsets[:-1]
    edges = edges[edges < len(data)]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    ends = texts.offsets[1:]
    after[ends[ends > 0] - 1] = False
    stop = np.flatnonzero(inside & ~after) + 1
    return Words(start, stop, Prefix(byte_codes(data)).spans(start, stop), np.searchsorted(start, texts.offsets))


def window_mask(n: int, offsets: np.ndarray, size: int) -> np.ndarray:
    """Which of the n - size + 1 windows of a slice lie within one text."""
    count = max(0, n - size + 1)
    room = np.zeros(count + 1, np.int32)
    length = offsets[1:] - offsets[:-1]
    fits = length >= size
    np.add.at(room, offsets[:-1][fits], 1)
    np.add.at(room, offsets[1:][fits] - size + 1, -1)
    return np.cumsum(room[:-1]) > 0


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive values."""
    n = len(values)
    if n < width:
        return values[:0]
    blocks = -(-n // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


class Runs(NamedTuple):
    """Neighbouring windows that share their anchor: first and last window, and the anchor's position."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def runs(grams: np.ndarray, valid: np.ndarray, reach: int) -> Runs:
    """Deal windows out to anchors.

    A window sees `reach` consecutive grams and takes the least of them, the
    leftmost on a tie, as its anchor. The choice depends on the window's
    content alone, so equal windows have equal anchors at equal distance,
    wherever they stand. `valid` marks the windows to deal out.
    """
    place = np.arange(len(grams), dtype=np.uint64)
    shift = np.uint64(max(1, int(len(grams)).bit_length()))
    least = sliding_minimum((grams >> shift << shift) | place, reach)[: len(valid)]
    anchor = (least & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
    anchor[~valid] = -1
    if not len(anchor):
        return Runs(*(np.zeros(0, np.int64),) * 3)
    change = np.flatnonzero(np.diff(anchor)) + 1
    first, last = np.r_[0, change], np.r_[change, len(anchor)] - 1
    keep = anchor[first] >= 0
    return Runs(first[keep], last[keep], anchor[first[keep]])
