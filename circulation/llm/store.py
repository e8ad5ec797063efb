"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from circulation.runtime import run_dir


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run in this block drop their shuffle files when they end.

    Otherwise the files stay until the driver happens to collect garbage, so a
    job of many steps would hold those of all steps at once.
    """
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


def write(df: DataFrame, path: str) -> DataFrame:
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once and read them back: later steps neither repeat the work nor depend on the executors that did it."""
    return write(df, run_dir(df.sparkSession, name))


class Scratch:
    """A folder for tables that are only needed until a result is written. It goes when the block ends."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.tables = spark, run_dir(spark, name), 0

    def __enter__(self) -> Scratch:
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        return write(df, f"{self.folder}/{self.tables}")

    def __exit__(self, kind: type[BaseException] | None, error: BaseException | None, trace: TracebackType | None) -> None:
        if self.tables:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
