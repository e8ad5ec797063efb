"""Every version that a loan row ever had."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def loan_version_history(feed: DataFrame) -> DataFrame:
    """One row for each version of each loan, from the change feed in the order of `seq`.

    An insert or update begins a version, even if no value changes, and the
    loan's next event ends it, a delete too. Returns `transaction_id, version`
    (from 1 per loan), `book_id, transaction_type, return_date, changed_at,
    from_seq, until_seq`, the last null for the current version. Redelivered
    events count once. A loan has few events however busy its book or member,
    so they are ordered in one window.
    """
    loan = Window.partitionBy("transaction_id").orderBy("seq")
    kept = (F.col("op") != "delete").cast("int")
    events = feed.dropDuplicates(["seq"]).withColumns({"until_seq": F.lead("seq").over(loan), "version": F.sum(kept).over(loan).cast("int")})
    return events.where("op <> 'delete'").select(
        "transaction_id", "version", "book_id", "transaction_type", "return_date", F.col("event_time").alias("changed_at"), F.col("seq").alias("from_seq"), "until_seq"
    )


def loans_as_of(versions: DataFrame, seq: int) -> DataFrame:
    """The loans as they stood after change `seq`."""
    return versions.where((F.col("from_seq") <= seq) & (F.col("until_seq").isNull() | (F.col("until_seq") > seq)))


LOAN_VERSION_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT * FROM stock_feed),
     n AS (SELECT *, lead(seq) OVER (PARTITION BY transaction_id ORDER BY seq) AS until_seq FROM e)
SELECT transaction_id, row_number() OVER (PARTITION BY transaction_id ORDER BY seq) AS version, book_id, transaction_type,
       return_date, event_time AS changed_at, seq AS from_seq, until_seq
FROM n WHERE op <> 'delete'
"""
