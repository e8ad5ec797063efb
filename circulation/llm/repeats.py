"""Finding every window of a corpus that also starts somewhere else.

A window is a fixed number of consecutive bytes or words of one text. Each
window chooses an anchor inside itself by its content alone, so equal windows
choose equal anchors at equal distance, and neighbouring windows mostly share
one. Windows that share an anchor form a run. That leaves a few rows per
hundred symbols to compare:

1. A count-min sketch of the anchors leaves out runs whose anchor is unique.
2. Runs with equal surroundings get equal ranks: all their windows repeat.
3. Only where one anchor stands in different surroundings are single windows
   compared, one specimen of each surrounding standing for its copies.

Every step is an equi-join or an aggregate on 64-bit fingerprints. No step
brings the copies of a passage together in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.llm.rolling import Prefix, Texts, byte_codes, mix, runs, slices, window_mask, words
from circulation.llm.sketch import cells_for, sketch
from circulation.llm.store import Scratch, materialise


class Window(NamedTuple):
    """What a window is: its unit ("bytes" or "words"), its length, and the length of an anchor."""

    unit: str
    size: int
    gram: int


class Dealt(NamedTuple):
    """The runs of a slice: first and last window, anchor, rank; each text's first symbol; and the symbols' prefix sums."""

    first: np.ndarray
    last: np.ndarray
    cover: np.ndarray
    rank: np.ndarray
    offsets: np.ndarray
    prefix: Prefix


def deal(texts: Texts, window: Window) -> Dealt:
    if window.unit == "words":
        found = words(texts)
        codes, offsets = found.code, found.offsets
    else:
        codes, offsets = byte_codes(texts.data), texts.offsets
    prefix = Prefix(codes)
    grams = prefix.windows(window.gram)
    own = runs(grams, window_mask(len(codes), offsets, window.size), window.size - window.gram + 1)
    place = mix((own.anchor - own.first).astype(np.uint64) + np.uint64(1))
    return Dealt(own.first, own.last, grams[own.anchor], mix(prefix.spans(own.first, own.last + window.size) + place), offsets, prefix)


def repeated_windows(docs: DataFrame, window: Window, earlier: bool = False) -> DataFrame:
    """The repeated windows of `docs` (key, doc_id, text) as `key`, `runs`: a list of first and last window.

    A window counts if it starts elsewhere too, in the same text or another;
    with `earlier`, if it also starts in a text with a smaller doc_id. Rows
    with a null doc_id then neither cause nor suffer removal.
    """
    with Scratch(docs.sparkSession, "repeats") as scratch:
        return found_windows(docs, window, earlier, scratch)


def found_windows(docs: DataFrame, window: Window, earlier: bool, scratch: Scratch) -> DataFrame:
    cells = cells_for(docs, 1 / 8)

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in slices(batch["text"]):
            yield deal(texts, window).cover

    seen = sketch(docs.select("text"), anchors, cells=cells)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                found = deal(texts, window)
                keep = np.flatnonzero(seen.reported(found.cover))
                yield located(batch, texts, found.offsets, found.first[keep], {
                    "last": lambda start: pa.array((found.last[keep] - start).astype(np.int32)),
                    "cover": lambda _: pa.array(found.cover[keep].astype(np.uint32).view(np.int32)),
                    "rank": lambda _: pa.array(found.rank[keep].view(np.int64)),
                })

    place = "key long, doc_id long, first int"
    table = scratch.keep(docs.mapInArrow(candidates, f"{place}, last int, cover int, rank long"))
    seen.drop()
    specimen = F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key")) if earlier else F.min("key")
    more = [F.min("doc_id").alias("owner")] if earlier else []
    kinds = table.groupBy("rank").agg(F.min("cover").alias("cover"), F.count(F.lit(1)).alias("n"), specimen.alias("specimen"), *more)
    whole = table.join(kinds.where("n > 1"), "rank").where("doc_id > owner" if earlier else "true").select("key", "first", "last")

    mixed = kinds.groupBy("cover").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("cover")
    specimens = kinds.join(mixed, "cover", "left_semi").select(F.col("specimen").bitwiseXOR(F.col("rank")).alias("id"))
    wanted = sketch(specimens, lambda batch: [mix(np.asarray(batch["id"]).view(np.uint64))], reach=1, cells=cells)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch["key"]).view(np.uint64)
            for texts in slices(batch["text"]):
                found = deal(texts, window)
                row = np.searchsorted(found.offsets, found.first, "right") - 1 + texts.first
                name = mix(keys[row] ^ found.rank)
                keep = np.flatnonzero(wanted.reported(name))
                if not earlier:  # where a text repeats itself, one place tells enough
                    keep = np.sort(keep[np.unique(name[keep], return_index=True)[1]])
                first, count = found.first[keep], (found.last - found.first + 1)[keep]
                at = np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
                yield located(batch, texts, found.offsets, at, {"window": lambda _: pa.array(found.prefix.spans(at, at + window.size).view(np.int64))})

    windows = scratch.keep(docs.mapInArrow(single, f"{place}, window long"))
    wanted.drop()
    if earlier:
        known = windows.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("other")).where("other > owner").select("window", "owner")
    else:
        known = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    partly = windows.join(known, "window").where("doc_id > owner" if earlier else "true").select("key", "first", F.col("first").alias("last"))
    return materialise(whole.unionByName(partly).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("runs")), "repeated-windows")


def located(batch: pa.RecordBatch, texts: Texts, offsets: np.ndarray, at: np.ndarray, more: dict) -> pa.RecordBatch:
    """Rows for positions of a slice, counted from the start of their text; `more` makes further columns from the texts' starts."""
    row = np.searchsorted(offsets, at, "right") - 1
    start = offsets[row]
    rows = pa.array(row + texts.first)
    columns = [batch["key"].take(rows), batch["doc_id"].take(rows), pa.array((at - start).astype(np.int32)), *(f(start) for f in more.values())]
    return pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "first", *more])


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id and text with a key that tells rows apart by both. Rows equal in both share it, and their fate."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.withColumn("key", F.xxhash64("doc_id", "text"))


def covered(found: list[dict] | None, size: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of the maximal stretches of a text of n symbols that its listed windows cover."""
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    depth = np.zeros(n + 1, np.int64)
    first, last = (np.array([x[k] for x in found]) for k in ("first", "last"))
    np.add.at(depth, first, 1)
    np.add.at(depth, last + size, -1)
    inside = np.r_[False, np.cumsum(depth[:-1]) > 0, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]
