"""The loan change feed: rebuilding loan state, reconciling it with the loan
table, and finding events applied out of time order.

`seq` is the order in which changes were applied and decides every
question of "latest"; `event_time` is only when a change happened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.functions.loans import unique_loans
from circulation.runtime import parts_for, shared_dir

STATE_COLUMNS = ("transaction_id", "book_id", "transaction_type", "return_date", "last_seq")
#: Before the time of any event, in microseconds.
NEVER = -(1 << 63)


def merge_feed_into_loans(feed: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Upsert change events into a loan state table keyed by transaction id:
    the change with the highest `seq` wins and a winning delete removes the
    loan. Merging the same events again changes nothing.

    `state` (optional) holds earlier merged rows; they take part as events
    of their `last_seq`, so the merge is associative and re-runnable. The
    latest change per loan is a `max` over `struct(seq, ...)`, which Spark
    aggregates partially before the shuffle."""
    ev = feed.select(
        "transaction_id",
        F.col("seq"),
        "op",
        "book_id",
        "transaction_type",
        "return_date",
    )
    if state is not None:
        ev = ev.unionByName(
            state.select(
                "transaction_id",
                F.col("last_seq").alias("seq"),
                F.lit("upsert").alias("op"),
                "book_id",
                "transaction_type",
                "return_date",
            )
        )
    latest = ev.groupBy("transaction_id").agg(
        F.max(F.struct("seq", "op", "book_id", "transaction_type", "return_date")).alias("e")
    )
    return latest.where(F.col("e.op") != "delete").select(
        "transaction_id",
        F.col("e.book_id").alias("book_id"),
        F.col("e.transaction_type").alias("transaction_type"),
        F.col("e.return_date").alias("return_date"),
        F.col("e.seq").alias("last_seq"),
    )


MERGE_FEED_INTO_LOANS_SQL = """
WITH e AS (SELECT DISTINCT * FROM stock_feed),
     r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) AS rn FROM e)
SELECT transaction_id, book_id, transaction_type, return_date, seq AS last_seq FROM r
WHERE rn = 1 AND op <> 'delete'
"""


def reconcile_feed_with_loans(feed: DataFrame, loans: DataFrame) -> DataFrame:
    """Loans where the state rebuilt from the feed disagrees with the loan
    table: `missing_in_feed`, `missing_in_table`, `type_differs`,
    `book_differs` or `return_date_differs` (the first that applies)."""
    state = merge_feed_into_loans(feed).select(
        "transaction_id",
        F.col("book_id").alias("s_book"),
        F.col("transaction_type").alias("s_type"),
        F.col("return_date").alias("s_ret"),
        F.lit(True).alias("in_state"),
    )
    table = unique_loans(loans.select("transaction_id", "book_id", "transaction_type", "return_date")).select(
        "transaction_id",
        F.col("book_id").alias("t_book"),
        F.col("transaction_type").alias("t_type"),
        F.col("return_date").alias("t_ret"),
        F.lit(True).alias("in_table"),
    )
    j = state.join(table, "transaction_id", "full_outer")
    issue = (
        F.when(F.col("in_state").isNull(), F.lit("missing_in_feed"))
        .when(F.col("in_table").isNull(), F.lit("missing_in_table"))
        .when(~F.col("s_type").eqNullSafe(F.col("t_type")), F.lit("type_differs"))
        .when(~F.col("s_book").eqNullSafe(F.col("t_book")), F.lit("book_differs"))
        .when(~F.col("s_ret").eqNullSafe(F.col("t_ret")), F.lit("return_date_differs"))
    )
    return j.select("transaction_id", issue.alias("issue")).where(F.col("issue").isNotNull())


RECONCILE_FEED_WITH_LOANS_SQL = """
WITH e AS (SELECT DISTINCT * FROM stock_feed),
     r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) AS rn FROM e),
     s AS (SELECT transaction_id, book_id, transaction_type, return_date FROM r WHERE rn = 1 AND op <> 'delete'),
     t AS (SELECT DISTINCT transaction_id, book_id, transaction_type, return_date FROM loan_records),
     j AS (SELECT coalesce(s.transaction_id, t.transaction_id) AS transaction_id,
             CASE WHEN s.transaction_id IS NULL THEN 'missing_in_feed'
                  WHEN t.transaction_id IS NULL THEN 'missing_in_table'
                  WHEN s.transaction_type IS DISTINCT FROM t.transaction_type THEN 'type_differs'
                  WHEN s.book_id IS DISTINCT FROM t.book_id THEN 'book_differs'
                  WHEN s.return_date IS DISTINCT FROM t.return_date THEN 'return_date_differs' END AS issue
           FROM s FULL OUTER JOIN t ON s.transaction_id = t.transaction_id)
SELECT * FROM j WHERE issue IS NOT NULL
"""


def late_feed_events(feed: DataFrame) -> DataFrame:
    """Events applied after an event that happened later: for each, the lag
    behind the latest `event_time` among events with a smaller `seq`.

    The feed is sorted into consecutive chunks, more of them the longer it is.
    Each is read once in order, beginning with the latest time of all earlier
    chunks, so no task holds more than a chunk and no window spans the feed."""
    events = feed.select("seq", "transaction_id", "book_id", F.unix_micros("event_time").alias("at"))
    shared_dir(feed.sparkSession)
    events = events.repartitionByRange(parts_for(feed), "seq").sortWithinPartitions("seq").withColumn("chunk", F.spark_partition_id()).checkpoint()
    before, latest = {}, NEVER
    for chunk, at in sorted(events.where("at is not null").groupBy("chunk").agg(F.max("at")).collect()):
        before[chunk], latest = latest, max(latest, at)

    def late(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest = last = None
        for batch in batches:
            if not len(batch):
                continue
            if latest is None:
                latest = before.get(batch["chunk"][0].as_py(), NEVER)
            seq, at = batch["seq"].to_numpy(), batch["at"].fill_null(NEVER).to_numpy()
            reached = np.maximum.accumulate(np.r_[latest, at])
            first = np.r_[seq[0] != last, seq[1:] != seq[:-1]]  # copies of an event follow it
            found = pa.array(first & (at > NEVER) & (reached[:-1] > at))
            latest, last = reached[-1], seq[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(reached[:-1])], [*batch.schema.names[:4], "latest"]).filter(found)

    found = events.mapInArrow(late, "seq long, transaction_id long, book_id long, at long, latest long")
    lag = (F.col("latest") - F.col("at")) / F.lit(1_000_000.0)
    return found.select("seq", "transaction_id", "book_id", F.timestamp_micros("at").alias("event_time"), lag.cast("double").alias("lateness_seconds"))


LATE_FEED_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT seq, transaction_id, book_id, event_time FROM stock_feed),
     w AS (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM e)
SELECT seq, transaction_id, book_id, event_time,
       (epoch_us(prev) - epoch_us(event_time)) / 1000000.0 AS lateness_seconds
FROM w WHERE prev > event_time
"""
