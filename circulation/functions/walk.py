"""Following a level through ordered events, however many one group has.

A level starts somewhere, and each event moves it by a step and keeps it
within bounds: copies on a shelf, loans a member has open. What comes out
depends on the order, so events are sorted into consecutive chunks. Any run of
events is a function `x -> min(max(x + a, low), high)`, so a chunk can be
summed up without knowing the level it starts from. Only the groups that go on
from one chunk to the next need that, at most one a chunk; their levels are
worked out first, and then every chunk is followed by itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from circulation.runtime import shared_dir

FAR = 1 << 60


def walked(events: DataFrame, groups: Sequence[str], order: Sequence[str], name: str = "before") -> DataFrame:
    """`events` with the level that each one finds, as `name`.

    Events hold `start` (the level before the group's first event), `step`,
    and the bounds `low` and `high`, null for none; these four columns are
    dropped. Groups are named by 64-bit numbers, and `order` must be total
    within a group.
    """
    groups, keys = list(groups), [*groups, *order]
    given = [c for c in events.columns if c not in ("start", "step", "low", "high")]
    numbers = (F.coalesce(F.col(c).cast("long"), F.lit(other)).alias(f"_{c}") for c, other in (("start", 0), ("step", 0), ("low", -FAR), ("high", FAR)))
    sorted_ = events.select(*given, *numbers).repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_chunk", F.spark_partition_id())
    shared_dir(events.sparkSession)
    sorted_ = sorted_.checkpoint()

    def parts(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, ...], int, int]]:
        """The stretches of a batch that belong to one group."""
        ids = [np.asarray(batch[g]) for g in groups]
        new = np.zeros(max(0, len(batch) - 1), bool)
        for own in ids:
            new |= own[1:] != own[:-1]
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a < b:
                yield tuple(int(own[a]) for own in ids), a, b

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first and the last group of a chunk, each as one function."""
        found: list[list] = []
        for batch in batches:
            step, low, high = (batch[c].to_pylist() for c in ("_step", "_low", "_high"))
            for group, first, stop in parts(batch):
                if not found or found[-1][0] != group:
                    found[1:] = [[group, batch["_chunk"][first].as_py(), batch["_start"][first].as_py(), 0, -FAR, FAR]]
                _, _, _, a, least, most = found[-1]
                for s, lo, hi in zip(step[first:stop], low[first:stop], high[first:stop], strict=True):
                    a += s
                    least = min(max(least + s, lo), hi)
                    most = min(max(most + s, lo), hi)
                found[-1][3:] = a, least, most
        if found:
            group, *rest = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(group, pa.list_(pa.int64())), *(pa.array(r, pa.int64()) for r in rest)], ["group", "chunk", "start", "a", "low", "high"])

    ends: dict[int, list] = {}
    for row in sorted_.mapInArrow(summed, "group array<long>, chunk long, start long, a long, low long, high long").collect():
        ends.setdefault(row.chunk, []).append(row)
    carried: dict[int, int] = {}
    level, at = 0, None
    for chunk, rows in sorted(ends.items()):
        if rows[0].group == at:
            carried[chunk] = level
        last = rows[-1]
        level, at = min(max((level if last.group == at else last.start) + last.a, last.low), last.high), last.group

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, at = 0, None
        for batch in batches:
            step, low, high = (batch[c].to_pylist() for c in ("_step", "_low", "_high"))
            found: list[int] = []
            for group, first, stop in parts(batch):
                if group != at:
                    chunk, start = batch["_chunk"][first].as_py(), batch["_start"][first].as_py()
                    level, at = carried.get(chunk, start) if at is None else start, group
                for s, lo, hi in zip(step[first:stop], low[first:stop], high[first:stop], strict=True):
                    found.append(level)
                    level = min(max(level + s, lo), hi)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in given), pa.array(found, pa.int64())], [*given, name])

    return sorted_.mapInArrow(followed, StructType([*sorted_.select(*given).schema, StructField(name, LongType())]))
