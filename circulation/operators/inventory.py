"""Available-copy tracking from loans and the loan change feed.

The copy counter follows two rules: an inserted `Borrow` takes a copy unless
none is left (the loan is still recorded), and an update that leaves a loan
`Return` with a return date gives one back unless that would exceed the
total (the return is then refused). Because of the clamping, the final count
depends on event order, so the feed is folded in ascending `seq`.

Scale: the busiest book can hold a large share of all events. No operator
here sorts or collects one book's whole history in one task. The feed is
range-partitioned by `seq` into balanced, contiguous chunks; each
(book, chunk) group is folded into a three-number summary (see
`circulation.functions.stock`), and the per-book summaries (at most one per
chunk) are folded afterwards. Exact redeliveries share their `seq` and fall
into the same chunk, where they are removed without a separate shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.functions import stock
from circulation.functions.loans import open_loans
from circulation.functions.ranking import with_positions
from circulation.runtime import parts_for


def apply_borrows(db) -> DataFrame:
    """Stock after taking one copy per open loan of each book, stopping at 0.

    `available = max(stored - n, 0)`: a stored value above the total stays
    when `n` is small, a negative one becomes 0. Loans of unknown books are
    ignored. The per-book count is partial-aggregated before its shuffle.
    """
    n = open_loans(db["loan_records"], "transaction_id", "book_id").groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        db["books"]
        .select("book_id", "available_copies")
        .join(n, "book_id", "left")
        .select(
            "book_id",
            F.greatest(F.col("available_copies") - F.coalesce(F.col("n"), F.lit(0)), F.lit(0))
            .cast("int")
            .alias("available_copies"),
        )
    )


APPLY_BORROWS_SQL = """
WITH l AS (SELECT DISTINCT transaction_id, book_id FROM loan_records
           WHERE lower(transaction_type) = 'borrow' AND return_date IS NULL),
     n AS (SELECT book_id, count(*) AS n FROM l GROUP BY book_id)
SELECT b.book_id, CAST(greatest(b.available_copies - coalesce(n.n, 0), 0) AS INTEGER) AS available_copies
FROM books b LEFT JOIN n ON n.book_id = b.book_id
"""


def _book_stock(db) -> DataFrame:
    return db["books"].select("book_id", "total_copies", stock.start_stock().alias("start"))


def _chunked(feed: DataFrame, chunks: int | None = None) -> DataFrame:
    """Feed rows range-partitioned by `seq`, tagged with their chunk number.

    Chunks are contiguous, ascending `seq` ranges of balanced size; copies of
    one event (same `seq`) always share a chunk. A (book, chunk) group holds
    at most one chunk's events, so the number of chunks grows with the feed;
    the session's shuffle partitions are the least, to keep all cores busy."""
    return feed.repartitionByRange(chunks or parts_for(feed), "seq").withColumn("chunk", F.spark_partition_id())


@dataclass
class ReturnsResult:
    """Outcome of applying return updates: new stock per book, and every
    qualifying event marked accepted or refused."""

    stock: DataFrame
    events: DataFrame


def apply_returns(db) -> ReturnsResult:
    """Give back one copy per qualifying return update, in `seq` order per book,
    refusing those beyond the total.

    With start stock `s` and total `t`, the first `t - s` events of a book are
    accepted. Counts come from a partial aggregate; the per-event decision
    uses the event's rank within its book from `with_positions`, so no window
    spans a whole book.
    """
    qualifying = (
        db["stock_feed"]
        .where(
            (F.col("op") == "update")
            & (F.lower(F.col("transaction_type")) == "return")
            & F.col("return_date").isNotNull()
        )
        .select("seq", "book_id", "transaction_id", "return_date")
    )
    books = _book_stock(db)
    events = qualifying.dropDuplicates(["seq"]).join(books.select("book_id"), "book_id", "left_semi")
    ranked = (
        with_positions(events, ["seq"], ["book_id"], "rank")
        .join(books, "book_id")
        .select(
            "seq",
            "book_id",
            "transaction_id",
            "return_date",
            (F.col("rank") <= (F.col("total_copies") - F.col("start"))).alias("accepted"),
        )
    )
    counts = events.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    accepted = F.least(F.col("n"), F.greatest(F.col("total_copies") - F.col("start"), F.lit(0))).cast("long")
    result = counts.join(books, "book_id").select(
        "book_id",
        (F.col("start") + accepted).cast("int").alias("available_copies"),
        accepted.alias("accepted"),
        (F.col("n") - accepted).cast("long").alias("rejected"),
    )
    return ReturnsResult(stock=result, events=ranked)


APPLY_RETURNS_SQL = """
WITH e AS (SELECT DISTINCT seq, book_id FROM stock_feed
           WHERE op = 'update' AND lower(transaction_type) = 'return' AND return_date IS NOT NULL),
     b AS (SELECT book_id, total_copies, least(greatest(available_copies, 0), total_copies) AS s FROM books),
     r AS (SELECT e.book_id, row_number() OVER (PARTITION BY e.book_id ORDER BY e.seq) AS rk, b.total_copies, b.s
           FROM e JOIN b ON b.book_id = e.book_id)
SELECT book_id, CAST(s + count(*) FILTER (WHERE rk <= total_copies - s) AS INTEGER) AS available_copies,
       count(*) FILTER (WHERE rk <= total_copies - s) AS accepted,
       count(*) FILTER (WHERE rk > total_copies - s) AS rejected
FROM r GROUP BY book_id, total_copies, s
"""


def replay_summaries(feed: DataFrame, books: DataFrame, chunks: int | None = None) -> DataFrame:
    """`book_id, f, last_seq`: the composed clamp function of each book's feed
    events, and the highest `seq` among them.

    `feed` holds `seq, book_id, op, transaction_type, return_date`; `books`
    holds `book_id, total_copies`. Events without effect (delta 0) still
    count for `last_seq` but are dropped from the fold.
    """
    ev = feed.select("seq", "book_id", stock.feed_delta().alias("delta"))
    chunks = (
        _chunked(ev, chunks)
        .groupBy("book_id", "chunk")
        .agg(
            F.collect_set(F.when(F.col("delta") != 0, F.struct("seq", "delta"))).alias("events"),
            F.max("seq").alias("last_seq"),
        )
        .join(books.select("book_id", "total_copies"), "book_id")
        .select("book_id", "chunk", "last_seq", stock.fold_events(F.col("events"), F.col("total_copies")).alias("f"))
    )
    return chunks.groupBy("book_id").agg(
        stock.fold_summaries(
            F.collect_list(F.struct("chunk", F.col("f.a").alias("a"), F.col("f.lo").alias("lo"), F.col("f.hi").alias("hi")))
        ).alias("f"),
        F.max("last_seq").alias("last_seq"),
    )


def replay_inventory(db, chunks: int | None = None) -> DataFrame:
    """Final available copies per book after applying the whole change feed in
    order, each event clamped into `0..total`; a book without events keeps its
    start stock (stored copies limited to `0..total`)."""
    books = _book_stock(db)
    summaries = replay_summaries(db["stock_feed"], books, chunks)
    return books.join(summaries, "book_id", "left").select(
        "book_id",
        "total_copies",
        F.when(F.col("f").isNull(), F.col("start"))
        .otherwise(stock.apply(F.col("f"), F.col("start")))
        .cast("int")
        .alias("available_copies"),
    )


REPLAY_INVENTORY_SQL = """
WITH ev AS (SELECT DISTINCT seq, book_id,
              CASE WHEN op = 'insert' AND lower(transaction_type) = 'borrow' THEN -1
                   WHEN op = 'update' AND lower(transaction_type) = 'return' AND return_date IS NOT NULL THEN 1
                   ELSE 0 END AS delta
            FROM stock_feed),
     b AS (SELECT book_id, total_copies, least(greatest(available_copies, 0), total_copies) AS s FROM books),
     f AS (SELECT book_id, list(delta ORDER BY seq) AS ds FROM ev GROUP BY book_id)
SELECT b.book_id, b.total_copies,
       CAST(CASE WHEN f.ds IS NULL THEN b.s
            ELSE list_reduce(list_prepend(b.s, f.ds), lambda acc, x: least(b.total_copies, greatest(0, acc + x))) END
            AS INTEGER) AS available_copies
FROM b LEFT JOIN f ON f.book_id = b.book_id
"""
