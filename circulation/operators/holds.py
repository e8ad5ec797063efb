"""Giving returned copies to the members who wait for them."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.functions import stock
from circulation.functions.clock import as_timestamp, utc_day
from circulation.functions.loans import as_date
from circulation.functions.text import ieq

NONE = (1 << 62, 0)


class FreeCopies:
    """The returned copies of one book, to be taken in the order of their return within any span of days.

    Holds its copies by day, and a tree over the days whose nodes know the
    earliest copy left below them.
    """

    def __init__(self, days: list[int], seqs: list[int]):
        self.days: list[int] = []
        self.left: list[list[int]] = []
        for day, seq in zip(reversed(days), reversed(seqs), strict=True):
            if not self.days or self.days[-1] != day:
                self.days.append(day)
                self.left.append([])
            self.left[-1].append(seq)
        self.days.reverse()
        self.left.reverse()
        self.n = len(self.days)
        self.tree = [NONE] * self.n + [(own[-1], i) for i, own in enumerate(self.left)]
        for i in range(self.n - 1, 0, -1):
            self.tree[i] = min(self.tree[2 * i], self.tree[2 * i + 1])

    def take(self, since: int, until: int) -> tuple[int, int] | None:
        """The earliest copy left that came back from `since` to `until`, with its day."""
        a, b, best = bisect_left(self.days, since) + self.n, bisect_right(self.days, until) + self.n, NONE
        while a < b:
            if a & 1:
                best = min(best, self.tree[a])
                a += 1
            if b & 1:
                b -= 1
                best = min(best, self.tree[b])
            a, b = a >> 1, b >> 1
        if best == NONE:
            return None
        seq, day = best
        own, i = self.left[day], day + self.n
        own.pop()
        self.tree[i] = (own[-1], day) if own else NONE
        while i > 1:
            i >>= 1
            self.tree[i] = min(self.tree[2 * i], self.tree[2 * i + 1])
        return seq, self.days[day]


def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Holds with their copy, from rows sorted by book: first its copies by day and seq, then its holds by rank."""
    book, days, seqs, free = None, [], [], None
    for batch in batches:
        found = []
        for own, hold, since, until, seq in zip(*(batch[c].to_pylist() for c in ("book_id", "reservation_id", "since", "until", "seq")), strict=True):
            if own != book:
                book, days, seqs, free = own, [], [], None
            if hold is None:
                days.append(since)
                seqs.append(seq)
            else:
                free = free or FreeCopies(days, seqs)
                copy = free.take(since, until)
                if copy:
                    found.append((hold, *copy))
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["reservation_id", "copy_seq", "day"])


def fulfilled_holds(db) -> DataFrame:
    """The active holds that get a returned copy: `reservation_id, copy_seq, ready_on`.

    Copies are given out in the order of `seq`, each to the first hold on its
    book, by priority number, date and id, that still waits and covers the day
    on which the copy came back. Every copy ranks the holds alike and every
    hold ranks the copies alike, so there is only one outcome in which nobody
    is passed over, and letting the holds choose in their order leads to it
    too. That way holds pass through one at a time, and a task keeps only the
    returned copies of one book. A book's holds are all followed in one task.
    """
    holds = db["reservations"].where(ieq("status", "Active")).select("book_id", "reservation_id", "priority_number", "reservation_date", "expiry_date")
    number = {c: F.unix_date(c) for c in ("reservation_date", "expiry_date")}
    holds = holds.withColumns(number).withColumnsRenamed({"reservation_date": "since", "expiry_date": "until"}).where("since <= until")
    span = holds.groupBy("book_id").agg(F.min("since").alias("first"), F.max("until").alias("last"))
    feed = db["stock_feed"].where(stock.feed_delta() > 0).select("book_id", "seq", F.unix_date(utc_day("event_time")).alias("since")).dropDuplicates(["seq"])
    copies = feed.join(span, "book_id").where("since between first and last").drop("first", "last")
    wanted = holds.join(copies.select("book_id").distinct(), "book_id", "left_semi")
    rows = copies.unionByName(wanted, allowMissingColumns=True)
    order = ["book_id", F.col("reservation_id").isNotNull(), "priority_number", "since", "seq", "reservation_id"]
    found = rows.repartition("book_id").sortWithinPartitions(*order).select("book_id", "reservation_id", "since", "until", "seq")
    found = found.mapInArrow(matched, "reservation_id long, copy_seq long, day long")
    return found.select("reservation_id", "copy_seq", F.date_from_unix_date(F.col("day").cast("int")).alias("ready_on"))


def holds_after(db, given: DataFrame, as_of=None) -> DataFrame:
    """The reservations once the copies in `given` (see `fulfilled_holds`) are handed out, with `copy_seq` and `ready_on`.

    Active holds become `Fulfilled` with a copy, and else `Expired` if they
    ended before `as_of`; `updated_at` moves only for these. A column
    `waited` marks the holds that were active.
    """
    holds = db["reservations"]
    active = F.coalesce(ieq("status", "Active"), F.lit(False))
    became = F.when(F.col("copy_seq").isNotNull(), "Fulfilled").when(F.col("waited") & (F.col("expiry_date") < as_date(as_of)), "Expired")
    after = holds.withColumn("waited", active).join(given, "reservation_id", "left").withColumn("became", became)
    moved = F.when(F.col("became").isNotNull(), as_timestamp(as_of)).otherwise(F.col("updated_at"))
    return after.withColumns({"status": F.coalesce("became", "status"), "updated_at": moved}).select(*holds.columns, "copy_seq", "ready_on", "waited")
