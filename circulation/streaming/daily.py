"""Running count of loan change events per day and operation.

Redelivered events (same `seq`) are dropped with stateful deduplication;
late events still count toward the day they happened, so the aggregation
has no watermark (its state is one row per day and operation). Updated
counts are written per micro-batch; the newest row per (day, op) is the
current count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from circulation.functions.clock import utc_day
from circulation.streaming.sinks import latest_per_key, read_batches, write_batch

SCHEMA = "day date, op string, events long"


def daily_counts(feed_stream: DataFrame) -> DataFrame:
    return (
        feed_stream.select("seq", "op", "event_time")
        .dropDuplicates(["seq"])
        .groupBy(utc_day("event_time").alias("day"), "op")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def start_daily_counts(feed_stream: DataFrame, out_dir: str, checkpoint: str, available_now=True) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, "counts", batch_id)

    w = daily_counts(feed_stream).writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out_dir, "counts", SCHEMA), ["day", "op"]).select("day", "op", "events")


STREAM_DAILY_CIRCULATION_SQL = """
SELECT CAST(event_time AS DATE) AS day, op, count(DISTINCT seq) AS events FROM stock_feed GROUP BY 1, 2
"""
