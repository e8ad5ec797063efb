"""Session-level helpers: where jobs write, and which joins get a broadcast hint."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation.schema import BOUNDED_TABLES

#: The rows that one task sorts, groups or folds at a time, about this many at most.
TASK_ROWS = 500_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir`. Only a local-mode session without that
    setting gets a private temporary folder (which is then also set as the
    checkpoint dir); on a cluster the setting is required, because a folder
    local to one machine is invisible to the executors and lost with it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="circulation-")
        spark.sparkContext.setCheckpointDir(base)
        return base
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job under the shared folder."""
    base = shared_dir(spark)
    return os.path.join(base, "circulation-runs", job, uuid.uuid4().hex)


def parts_for(df: DataFrame) -> int:
    """How many parts a stored table should be dealt into so that a task's share does not grow with it.

    The session's shuffle partitions are the least, to keep all cores busy."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // TASK_ROWS))


@contextmanager
def small_tasks(largest: DataFrame) -> Iterator[None]:
    """Queries that run in this block read and group little in each task, however large the `largest` table is.

    Adaptive execution joins partitions by their compressed size, in which
    millions of keys look small, and grouping them takes many times as much memory.
    """
    conf = largest.sparkSession.conf
    wanted = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts_for(largest)),
    }
    before = {name: conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def small(df: DataFrame, table: str) -> DataFrame:
    """Broadcast hint for the lookup tables whose size is fixed by the
    library's setup (genres, publishers, tiers, staff); any other table is
    returned unchanged so that adaptive execution decides from measured sizes."""
    return F.broadcast(df) if table in BOUNDED_TABLES else df


def stored(spark: SparkSession, path: str):
    """What lies at a path in any file system Spark can open: its Hadoop file status, or None."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.getFileStatus(where) if system.exists(where) else None
