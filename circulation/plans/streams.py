"""Streaming jobs run to completion over a dataset root (`availableNow`),
with their checkpoint and output in a run folder under the shared folder.
Run again with the same folder, a job resumes from its checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from circulation.runtime import run_dir
from circulation.sources import load_db, stream_table
from circulation.streaming import availability, daily, ingest


def _dirs(spark, job, out):
    out = out or run_dir(spark, job)
    return out, os.path.join(out, "output"), os.path.join(out, "checkpoint")


def stream_availability(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-book available copies kept by a stream over the change feed; the
    current state after all available events."""
    out, data, ckpt = _dirs(spark, "stream_availability", out)
    feed = stream_table(spark, root, "stock_feed", max_files_per_trigger)
    q = availability.start_availability(load_db(spark, root)["books"], feed, data, ckpt)
    q.awaitTermination()
    return availability.current_availability(spark, data)


def ingest_loan_stream(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate loan rows arriving on a stream; accepted and rejected rows are
    written apart; returns the outcome per ingested transaction."""
    out, data, ckpt = _dirs(spark, "ingest_loan_stream", out)
    db = load_db(spark, root)
    loans = stream_table(spark, root, "loan_records", max_files_per_trigger)
    q = ingest.start_ingest(loans, db["members"], db["books"], db["staff"], data, ckpt)
    q.awaitTermination()
    return ingest.ingest_outcomes(spark, data)


def stream_daily_circulation(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of change events per day and operation; the current
    counts after all available events."""
    out, data, ckpt = _dirs(spark, "stream_daily_circulation", out)
    feed = stream_table(spark, root, "stock_feed", max_files_per_trigger)
    q = daily.start_daily_counts(feed, data, ckpt)
    q.awaitTermination()
    return daily.current_counts(spark, data)
