"""Writing the outcome of inserts, updates and deletes.

Each helper writes the changed table(s) and the set-aside rows with their
reasons under `out`, then returns DataFrames read back from what was written,
so the caller's result and the stored tables cannot disagree.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from circulation.operators import mutations as mu


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_insert(spark: SparkSession, table: str, result: mu.InsertResult, out: str) -> mu.InsertResult:
    accepted = _write(result.accepted, os.path.join(out, "accepted", table))
    rejected = _write(result.rejected, os.path.join(out, "rejected", table))
    return mu.InsertResult(table=result.table, accepted=accepted, rejected=rejected)


def write_update(spark: SparkSession, table: str, result: mu.UpdateResult, out: str) -> mu.UpdateResult:
    updated = _write(result.table, os.path.join(out, table))
    rejected = _write(result.rejected, os.path.join(out, "rejected", table))
    return mu.UpdateResult(table=updated, rejected=rejected)


def write_delete(spark: SparkSession, result: mu.DeleteResult, out: str) -> mu.DeleteResult:
    tables = {}
    for name, df in result.tables.items():
        folder = name.replace(":", "_")
        tables[name] = _write(df, os.path.join(out, folder))
    outcome = _write(result.outcome, os.path.join(out, "outcome"))
    return mu.DeleteResult(outcome=outcome, tables=tables)
