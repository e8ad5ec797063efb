"""Stock jobs: borrows, return updates, and the full replay of the feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation.operators import inventory as inv
from circulation.operators import purchases, stockouts
from circulation.runtime import run_dir
from circulation.sources import load_db


def apply_borrows(spark: SparkSession, root: str) -> DataFrame:
    return inv.apply_borrows(load_db(spark, root))


def apply_returns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply qualifying return updates; write the new stock per book, the
    return events split into accepted and refused, and the changes of the loan
    table that follow from the accepted ones."""
    out = out or run_dir(spark, "apply_returns")
    res = inv.apply_returns(load_db(spark, root))
    res.events.write.partitionBy("accepted").parquet(os.path.join(out, "return_events"))
    events = spark.read.parquet(os.path.join(out, "return_events"))
    changes = events.where(F.col("accepted").cast("boolean")).groupBy("transaction_id").agg(F.max_by("return_date", "seq").alias("return_date"))
    changes.withColumn("transaction_type", F.lit("Return")).write.parquet(os.path.join(out, "loan_changes"))
    res.stock.write.parquet(os.path.join(out, "stock"))
    return spark.read.parquet(os.path.join(out, "stock"))


def replay_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inv.replay_inventory(load_db(spark, root))


def stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    return stockouts.stockout_periods(load_db(spark, root))


def copies_to_buy(spark: SparkSession, root: str) -> DataFrame:
    return purchases.copies_to_buy(load_db(spark, root))
