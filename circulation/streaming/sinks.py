"""Idempotent per-batch Parquet output and reading the latest state back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation.runtime import stored


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write one micro-batch's rows to `<root>/<name>/batch_id=<id>`,
    replacing that batch's folder if the batch is being retried."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        os.path.join(root, name, f"batch_id={batch_id}")
    )


def read_batches(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    path = os.path.join(root, name)
    if stored(spark, path) is None:
        return spark.createDataFrame([], schema + ", batch_id long")
    return spark.read.schema(schema + ", batch_id long").option("basePath", path).parquet(path)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from the highest batch id (the newest update)."""
    latest = df.groupBy(*keys).agg(F.max("batch_id").alias("_b"))
    return df.join(latest, keys).where(F.col("batch_id") == F.col("_b")).drop("_b")
