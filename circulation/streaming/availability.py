"""Available copies per book, kept current as loan changes arrive.

The feed stream is joined to the static book table for each book's total
and start stock, grouped by book, and folded in `seq` order with
`applyInPandasWithState`: the state per book is `(available, last_seq)`, so
it is bounded by the catalog and needs no timeout or watermark. Within a
micro-batch a book's events are sorted by `seq`; an event at or below the
book's `last_seq` is not applied and is reported (as `redelivered` when its
`seq` equals one already applied in this batch or the last one, else as
`stale`). Micro-batches are bounded by the source's per-trigger limits, so a
busy book contributes at most one batch's slice to one group at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from circulation.functions import stock
from circulation.streaming.sinks import latest_per_key, read_batches, write_batch

OUTPUT_SCHEMA = "kind string, book_id long, available_copies int, last_seq long, seq long"
STATE_SCHEMA = "available long, last_seq long"


def availability_updates(books: DataFrame, feed_stream: DataFrame) -> DataFrame:
    """Streaming DataFrame of per-book state rows (`kind = 'state'`) and of
    skipped events (`stale`, `redelivered`)."""
    # Defined here rather than at module level so that it is shipped to the
    # Python workers by value and needs no installed copy of this package.
    def _fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
        total = int(pdf["total_copies"].iloc[0])
        if state.exists:
            available, last_seq = state.get
            available = int(available)
            last_seq = None if pd.isna(last_seq) else int(last_seq)
        else:
            available, last_seq = int(pdf["start"].iloc[0]), None
        skipped_kind, skipped_seq = [], []
        for seq, delta in zip(pdf["seq"].tolist(), pdf["delta"].tolist()):
            if last_seq is not None and seq <= last_seq:
                skipped_kind.append("redelivered" if seq == last_seq else "stale")
                skipped_seq.append(seq)
                continue
            available = min(max(available + int(delta), 0), total)
            last_seq = seq
        state.update((available, last_seq))
        book = int(key[0])
        rows = [("state", book, available, last_seq, None)]
        rows += [(k, book, None, last_seq, s) for k, s in zip(skipped_kind, skipped_seq)]
        yield pd.DataFrame(rows, columns=["kind", "book_id", "available_copies", "last_seq", "seq"])

    b = books.select("book_id", "total_copies", stock.start_stock().alias("start"))
    ev = feed_stream.select("seq", "book_id", stock.feed_delta().alias("delta")).join(b, "book_id")
    return ev.groupBy("book_id").applyInPandasWithState(
        _fold, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def start_availability(books: DataFrame, feed_stream: DataFrame, out_dir: str, checkpoint: str, available_now=True) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, "updates", batch_id)

    w = availability_updates(books, feed_stream).writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def current_availability(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest `book_id, available_copies, last_seq` per book from the output."""
    rows = read_batches(spark, out_dir, "updates", OUTPUT_SCHEMA).where(F.col("kind") == "state")
    return latest_per_key(rows, ["book_id"]).select("book_id", "available_copies", "last_seq")


def skipped_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "updates", OUTPUT_SCHEMA).where(F.col("kind") != "state").select(
        "kind", "book_id", "seq", "batch_id"
    )


# The batch replay restricted to books with events, with their highest seq.
STREAM_AVAILABILITY_SQL = """
WITH ev AS (SELECT DISTINCT seq, book_id,
              CASE WHEN op = 'insert' AND lower(transaction_type) = 'borrow' THEN -1
                   WHEN op = 'update' AND lower(transaction_type) = 'return' AND return_date IS NOT NULL THEN 1
                   ELSE 0 END AS delta
            FROM stock_feed),
     b AS (SELECT book_id, total_copies, least(greatest(available_copies, 0), total_copies) AS s FROM books),
     f AS (SELECT book_id, list(delta ORDER BY seq) AS ds, max(seq) AS last_seq FROM ev GROUP BY book_id)
SELECT b.book_id,
       CAST(list_reduce(list_prepend(b.s, f.ds), lambda acc, x: least(b.total_copies, greatest(0, acc + x))) AS INTEGER)
       AS available_copies,
       f.last_seq
FROM b JOIN f ON f.book_id = b.book_id
"""
