"""Data-quality jobs: the individual checks, the relationship profile, and
the full audit that writes its violations and per-rule counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from circulation.operators import integrity as ic
from circulation.runtime import run_dir, small_tasks
from circulation.sources import load_db


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return ic.check_not_null(load_db(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return ic.check_primary_key(load_db(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return ic.check_unique(load_db(spark, root))


def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    return ic.check_row_rules(load_db(spark, root))


def check_enum_domains(spark: SparkSession, root: str) -> DataFrame:
    return ic.check_enum_domains(load_db(spark, root))


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    return ic.check_type_bounds(load_db(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return ic.check_foreign_keys(load_db(spark, root))


def relationship_profile(spark: SparkSession, root: str) -> DataFrame:
    return ic.relationship_profile(load_db(spark, root))


def integrity_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every violation and the per-rule counts; return the violations
    as written."""
    out = out or run_dir(spark, "integrity_audit")
    db = load_db(spark, root)
    vpath = os.path.join(out, "violations")
    with small_tasks(db["loan_records"]):
        ic.integrity_audit(db).write.parquet(vpath)
    written = spark.read.parquet(vpath)
    ic.violation_counts(written).coalesce(1).write.parquet(os.path.join(out, "violation_counts"))
    return written
