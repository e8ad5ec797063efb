"""How many copies the shelf lacked.

Number the places of the copies that are out. A borrow takes the lowest free
place, a return frees the lowest taken one. Then a book with `c` copies has as
many out as places up to `c` are taken, whatever `c` is, and a borrow finds its
shelf empty if its place lies beyond `c`. So one pass over a book's events
tells for every number of copies which borrows are met.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.functions import stock
from circulation.functions.walk import walked
from circulation.runtime import parts_for, shared_dir

#: More places than any book can need.
FAR = 1 << 40


class Places:
    """Which places are taken: `taken` for the first, and where that changes, the last place of each stretch, lowest at the end."""

    def __init__(self, taken: bool = False, ends: Iterable[int] = ()):
        self.taken, self.ends = taken, list(ends)

    @classmethod
    def first(cls, n: int) -> Places:
        """The first `n` places are taken."""
        return cls(True, [n]) if n > 0 else cls()

    def follow(self, borrows: list[bool]) -> list[int]:
        """Apply borrows (true) and returns (false) in order; the places that the borrows take."""
        taken, ends, found = self.taken, self.ends, []
        for borrow in borrows:
            place = 1
            if taken != borrow:
                taken = borrow
                if ends and ends[-1] == 1:
                    ends.pop()
                else:
                    ends.append(1)
            elif ends:
                place = ends[-1] = ends[-1] + 1
                if len(ends) > 1 and ends[-2] == place:
                    del ends[-2:]
            if borrow:
                found.append(place)
        self.taken = taken
        return found

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How many places are taken up to each end of a stretch; in between, the number grows evenly."""
        ends = np.array([0, *self.ends[::-1], FAR])
        return ends, np.r_[0, np.cumsum(np.diff(ends) * (np.arange(len(ends) - 1) % 2 != self.taken))]

    def after(self, change: int, least: Places, most: Places) -> Places:
        """The places after events that take `change` more than they free and lead from none taken to `least`, from all taken to `most`.

        Up to each place, the number taken moves by `change` within these bounds."""
        known = [p.counts() for p in (self, least, most)]
        at = np.unique(np.concatenate([ends for ends, _ in known]))
        for bound in known[1:]:  # where a bound is reached between two ends
            apart = np.interp(at, *known[0]) + change - np.interp(at, *bound)
            crossed = apart[:-1] * apart[1:] < 0
            at = np.union1d(at, at[:-1][crossed] + np.abs(apart[:-1][crossed]))
        own, low, high = (np.interp(at, *k) for k in known)
        grows = np.diff(np.minimum(np.maximum(own + change, low), high)) > 0
        return Places(bool(grows[0]), at[1:-1][grows[1:] != grows[:-1]].astype(int).tolist()[::-1])


def books_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
    """Each book's stretch of a sorted batch."""
    ids = batch["book_id"].to_numpy()
    cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if a < b:
            yield int(ids[a]), a, b


def copies_lacking(events: DataFrame, parts: int) -> DataFrame:
    """For each borrow, how many further copies it takes to meet it: `book_id, more`.

    `events` holds `book_id, seq, borrow, total` and `out`, the copies that are
    out before the book's first event. They are sorted into consecutive chunks.
    Only the book that goes on from one chunk to the next is summed up before.
    """
    keys = ["book_id", "seq"]
    shared_dir(events.sparkSession)
    events = events.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).withColumn("chunk", F.spark_partition_id()).checkpoint()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the events of a chunk's last book do."""
        first = last = None
        for batch in batches:
            for book, a, b in books_of(batch):
                if first is None:
                    first, chunk = book, batch["chunk"][a].as_py()
                if book != last:
                    last, out, held = book, batch["out"][a].as_py(), []
                held.append(batch["borrow"].slice(a, b - a))
        if first is not None:
            borrows = [x for some in held for x in some.to_pylist()]
            least, most = Places(), Places(True)
            least.follow(borrows)
            most.follow(borrows)
            row = {"chunk": chunk, "first": first, "last": last, "out": out, "change": 2 * sum(borrows) - len(borrows)}
            yield pa.RecordBatch.from_pylist([row | {"least": [int(least.taken), *least.ends], "most": [int(most.taken), *most.ends]}], schema=summary)

    summary = pa.schema([*((c, pa.int64()) for c in ("chunk", "first", "last", "out", "change")), *((c, pa.list_(pa.int64())) for c in ("least", "most"))])
    carried: dict[int, tuple[bool, list[int]]] = {}
    places, at = Places(), None
    for row in sorted(events.mapInArrow(summed, "chunk long, first long, last long, out long, change long, least array<long>, most array<long>").collect()):
        if row.first == at:
            carried[row.chunk] = places.taken, places.ends
        if row.last != at:
            places, at = Places.first(row.out), row.last
        places = places.after(row.change, *(Places(bool(p[0]), p[1:]) for p in (row.least, row.most)))

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, at = Places(), None
        for batch in batches:
            borrows, total, out = batch["borrow"].to_pylist(), batch["total"].to_numpy(), batch["out"].to_numpy()
            found: list[int] = []
            for book, a, b in books_of(batch):
                if book != at:
                    chunk = batch["chunk"][a].as_py() if at is None else None
                    places, at = Places(*carried[chunk]) if chunk in carried else Places.first(int(out[a])), book
                found += places.follow(borrows[a:b])
            own = np.flatnonzero(batch["borrow"].to_numpy(zero_copy_only=False))
            more = np.maximum(np.array(found, np.int64) - total[own], 0)
            yield pa.RecordBatch.from_arrays([batch["book_id"].take(pa.array(own)), pa.array(more)], ["book_id", "more"])

    return events.mapInArrow(followed, "book_id long, more long")


def copies_to_buy(db, percent: int = 5) -> DataFrame:
    """The fewest further copies of each book with which at most `percent` of its borrows find the shelf empty.

    Returns `book_id, borrows, unmet_borrows` (with the copies it has) and
    `copies_to_buy`. Events are followed once for all numbers of copies; a
    busy book's are followed in several tasks.
    """
    total = F.greatest(F.col("total_copies"), F.lit(0)).cast("long")
    start = F.least(F.greatest(F.col("available_copies"), F.lit(0)), total)
    books = db["books"].select("book_id", total.alias("total"), (total - start).alias("out"))
    parts = parts_for(db["stock_feed"])
    feed = db["stock_feed"].select("seq", "book_id", stock.feed_delta().alias("move")).where("move <> 0").repartition(parts, "seq").dropDuplicates(["seq"])
    lacking = copies_lacking(feed.join(books, "book_id").select("book_id", "seq", (F.col("move") < 0).alias("borrow"), "total", "out"), parts)
    lacking = lacking.groupBy("book_id", "more").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    now = lacking.groupBy("book_id").agg(F.sum("n").alias("borrows"), F.sum(F.when(F.col("more") > 0, F.col("n")).otherwise(0)).alias("unmet"))

    # Of the borrows that lack most, as many as allowed may stay unmet.
    short = now.where(F.col("unmet") * 100 > F.col("borrows") * percent).select("book_id", F.floor(F.col("borrows") * percent / 100).alias("allowed"))
    steps = lacking.where("more > 0").join(short, "book_id").withColumns({"place": -F.col("more"), "start": F.lit(0), "step": F.col("n"), "low": F.lit(None), "high": F.lit(None)})
    enough = walked(steps.drop("n"), ["book_id"], ["place"], "unmet").where("unmet <= allowed").groupBy("book_id").agg(F.min("more").alias("enough"))

    all_ = books.select("book_id").join(now, "book_id", "left").join(enough, "book_id", "left")
    return all_.select("book_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(name) for c, name in (("borrows", "borrows"), ("unmet", "unmet_borrows"), ("enough", "copies_to_buy"))))
