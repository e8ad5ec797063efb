"""When books had no copy on the shelf."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.functions import stock
from circulation.functions.walk import walked


def stockout_periods(db) -> DataFrame:
    """The periods without a copy of each book, by the loan change feed in the order of `seq`.

    A period begins with the event that takes the last copy, or is open from
    the start, and ends with the next event that brings one back. Returns
    `book_id, period` (from 1 per book), `start_seq, end_seq, out_since,
    out_until` (null where there is no such event) and `unmet_borrows`, the
    borrows recorded in between. A busy book's events are followed in several
    tasks; only those at an edge of a period or within one are looked at again.
    """
    books = db["books"].select("book_id", F.col("total_copies").alias("high"), stock.start_stock().alias("start"))
    feed = db["stock_feed"].select("seq", "book_id", "event_time", stock.feed_delta().alias("move")).where("move <> 0").dropDuplicates(["seq"])
    events = feed.join(books, "book_id").withColumns({"step": F.col("move"), "low": F.lit(0)})
    events = walked(events.withColumn("total", F.col("high")), ["book_id"], ["seq"], "copies")
    after = F.least(F.greatest(F.col("copies") + F.col("move"), F.lit(0)), F.col("total"))
    begins, ends = (F.col("copies") > 0) & (after == 0), (F.col("copies") <= 0) & (after > 0)
    unmet = (F.col("copies") == 0) & (F.col("move") < 0)
    kind = F.when(begins, "begins").when(ends, "ends").when(unmet, "unmet")
    marked = events.select("seq", "book_id", "event_time", kind.alias("kind")).where("kind is not null")

    # The period of each event is how many have begun so far.
    empty = books.where("start = 0").select("book_id", F.lit(1).cast("long").alias("period"))
    counted = marked.join(empty.withColumnRenamed("period", "start"), "book_id", "left")
    counted = walked(counted.withColumns({"step": (F.col("kind") == "begins").cast("int"), "low": F.lit(None), "high": F.lit(None)}), ["book_id"], ["seq"], "begun")
    counted = counted.withColumn("period", F.col("begun") + (F.col("kind") == "begins").cast("int"))
    events = counted.select("book_id", "period", "kind", "seq", "event_time").unionByName(empty, allowMissingColumns=True)

    def at(kind: str, column: str):
        return F.max(F.when(F.col("kind") == kind, F.col(column)))

    return events.groupBy("book_id", F.col("period").cast("int").alias("period")).agg(
        at("begins", "seq").alias("start_seq"),
        at("ends", "seq").alias("end_seq"),
        at("begins", "event_time").alias("out_since"),
        at("ends", "event_time").alias("out_until"),
        F.count_if(F.col("kind") == "unmet").alias("unmet_borrows"),
    )
