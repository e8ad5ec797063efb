"""Change-feed jobs: rebuilding loan state, reconciling, late events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from circulation.operators import feed as fd
from circulation.operators import history
from circulation.runtime import run_dir
from circulation.sources import load_db


def merge_feed_into_loans(spark: SparkSession, root: str, state_in: str | None = None, state_out: str | None = None) -> DataFrame:
    """Upsert the feed into a loan state table: merge the feed with the state
    at `state_in` (none for a first load), write the new state to
    `state_out` (a fresh run folder when omitted) and return it. Merging a
    feed into a state that already contains it yields the same state."""
    db = load_db(spark, root)
    state = spark.read.parquet(state_in) if state_in else None
    merged = fd.merge_feed_into_loans(db["stock_feed"], state)
    out = state_out or os.path.join(run_dir(spark, "merge_feed_into_loans"), "loan_state")
    merged.write.parquet(out)
    return spark.read.parquet(out)


def reconcile_feed_with_loans(spark: SparkSession, root: str) -> DataFrame:
    db = load_db(spark, root)
    return fd.reconcile_feed_with_loans(db["stock_feed"], db["loan_records"])


def late_feed_events(spark: SparkSession, root: str) -> DataFrame:
    return fd.late_feed_events(load_db(spark, root)["stock_feed"])


def loan_version_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every version of every loan, from which the loan table can be read
    as of any change (`history.loans_as_of`), and return them."""
    out = out or os.path.join(run_dir(spark, "loan_version_history"), "loan_versions")
    history.loan_version_history(load_db(spark, root)["stock_feed"]).write.parquet(out)
    return spark.read.parquet(out)
