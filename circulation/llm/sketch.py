"""Count-min sketches of 64-bit keys, built per partition and merged in parts.

A sketch has one or two rows of counters that stop at the count asked for. A
key's estimate is the least of its counters, so it is never below the true
count: keys that reach it are always reported, and a few others with them. Its
size follows the corpus up to what a worker can hold. Beyond that, more keys
are reported than need be and the exact steps that follow have more to do, with
the same results.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.llm.store import brief_shuffles

CELLS = 1 << 27
#: All rows of a sketch together: 256 MB of bits in each worker.
MOST_CELLS = 1 << 31
PARTS = 64
FLUSH = 1 << 21
FURTHER = 0xFFFF


class Sketch:
    """Which cells reached the wanted count, as bits that every worker holds. They are few and travel compressed."""

    def __init__(self, packed: Broadcast[dict[int, bytes]], cells: int, rows: int):
        self.packed, self.cells, self.rows = packed, cells, rows
        self.bits: np.ndarray | None = None

    def drop(self) -> None:
        """Free it on the driver and the executors, once all that asks it is written."""
        self.packed.destroy()

    def reported(self, keys: np.ndarray) -> np.ndarray:
        """For each key, whether it may have reached the wanted count."""
        if self.bits is None:
            self.bits = np.zeros(self.rows * self.cells // 8, np.uint8)
            for part, some in self.packed.value.items():
                self.bits.reshape(PARTS, -1)[part] = np.frombuffer(zlib.decompress(some), np.uint8)
        found, bits = np.ones(len(keys), bool), self.bits
        for cell in cells_of(keys, self.cells, self.rows):
            found &= (bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
        return found


def cells_for(texts: DataFrame, share: float, rows: int = 2) -> int:
    """How many cells each row should have for the column `text`: `share` for each byte, as a power of two."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max(CELLS, 1 << int(size * share).bit_length()), MOST_CELLS // rows)


def cells_of(keys: np.ndarray, cells: int, rows: int) -> list[np.ndarray]:
    """A key's counter in each row."""
    low = np.uint64(cells - 1)
    places = [(keys & low).astype(np.int64)]
    if rows == 2:
        places.append(((keys >> np.uint64(64 - cells.bit_length() + 1)) & low).astype(np.int64) + cells)
    return places


def gaps(cells: np.ndarray) -> bytes:
    """Sorted cells as the steps between them, two bytes for most: FURTHER stands for a step that goes on in the next two."""
    more, rest = np.divmod(np.diff(cells, prepend=np.uint32(0)), np.uint32(FURTHER))
    ends = np.cumsum(more.astype(np.int64) + 1)
    written = np.full(ends[-1] if len(ends) else 0, FURTHER, np.uint16)
    written[ends - 1] = rest
    return written.tobytes()


def cells_from(written: bytes) -> np.ndarray:
    """The cells that `gaps` wrote."""
    steps = np.frombuffer(written, np.uint16)
    return np.cumsum(steps, dtype=np.uint32)[steps != FURTHER]


def sketch(df: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], reach: int = 2, cells: int = CELLS, rows: int = 2) -> Sketch:
    """The sketch of the well-mixed 64-bit keys that `keys` draws from each batch; it reports those seen `reach` (up to 100) times.

    Each partition sends its counters as sorted lists of cells, one per part
    of the sketch. The tasks that merge a part hold only its counters. The
    result takes rows * cells / 8 bytes, whatever the input. One row does where
    a few more keys than need be do no harm.
    """
    each = rows * cells // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            cell = np.sort(np.concatenate([c.astype(np.uint32) for k in held for c in cells_of(k, cells, rows)]))
            if len(cell) > reach:  # more than `reach` of a kind tell nothing
                cell = cell[np.r_[np.ones(reach, bool), cell[reach:] != cell[:-reach]]]
            cuts = np.searchsorted(cell, np.arange(PARTS + 1, dtype=np.int64) * each)
            some = np.flatnonzero(np.diff(cuts))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array([gaps(cell[cuts[i] : cuts[i + 1]] - np.uint32(i * each)) for i in some], pa.binary())], ["part", "cells"])

        for batch in batches:
            for found in keys(batch):
                held.append(found)
                if sum(map(len, held)) >= FLUSH:
                    yield flush()
        if held:
            yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, some in zip(batch["part"].to_pylist(), batch["cells"], strict=True):
                cell, times = np.unique(cells_from(some.as_py()), return_counts=True)
                own = counters.setdefault(part, np.zeros(each, np.uint8))
                own[cell] = np.minimum(own[cell] + np.minimum(times, reach), reach)
        for part, own in counters.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([zlib.compress(np.packbits(own >= reach, bitorder="little").tobytes(), 1)], pa.binary())], ["part", "bits"])

    with brief_shuffles(df.sparkSession):
        merged = df.mapInArrow(count, "part int, cells binary").repartition(PARTS, "part").mapInArrow(merge, "part int, bits binary")
        packed = {row.part: bytes(row.bits) for row in merged.collect()}
    return Sketch(df.sparkSession.sparkContext.broadcast(packed), cells, rows)
