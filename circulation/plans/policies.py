"""Lending-policy jobs: due dates, limits, the hold queue, expiry of holds and
memberships, fines, the audit trail. `as_of` is the day to judge by, by default today (UTC)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation.operators import holds
from circulation.operators import policies as po
from circulation.runtime import run_dir
from circulation.sources import load_db


def tier_due_dates(spark: SparkSession, root: str) -> DataFrame:
    return po.tier_due_dates(load_db(spark, root))


def borrowing_limits(spark: SparkSession, root: str) -> DataFrame:
    return po.borrowing_limits(load_db(spark, root))


def reservation_queue(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return po.reservation_queue(load_db(spark, root), as_of)


def expire_reservations(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Write the reservations table with lapsed holds expired."""
    out = out or run_dir(spark, "expire_reservations")
    po.expire_reservations(load_db(spark, root), as_of).write.parquet(os.path.join(out, "reservations"))
    return spark.read.parquet(os.path.join(out, "reservations")).select("reservation_id", "status")


def fulfil_holds(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Give each returned copy to the first member waiting for it. Writes the
    reservations afterwards and a notice for each hold that got a copy; returns
    what became of each hold that was waiting."""
    out, db = out or run_dir(spark, "fulfil_holds"), load_db(spark, root)
    given, after, notices = (os.path.join(out, name) for name in ("copies_given", "holds", "notices"))
    holds.fulfilled_holds(db).write.parquet(given)
    table = holds.holds_after(db, spark.read.parquet(given), as_of)
    table.select(*db["reservations"].columns).write.parquet(os.path.join(out, "reservations"))
    table.where("waited").select("reservation_id", "book_id", "member_id", F.initcap("status").alias("status"), "copy_seq", "ready_on").write.parquet(after)
    done = spark.read.parquet(after)
    done.where("status = 'Fulfilled'").select("member_id", "reservation_id", "book_id", "ready_on").write.parquet(notices)
    return done


def refresh_member_status(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Write the members table with ended memberships expired."""
    out = out or run_dir(spark, "refresh_member_status")
    po.refresh_member_status(load_db(spark, root), as_of).write.parquet(os.path.join(out, "members"))
    return spark.read.parquet(os.path.join(out, "members")).select("member_id", "status")


def assess_fines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the loan table with fines set on returned loans, and apart the
    fines that its column cannot hold; return all fines."""
    out = out or run_dir(spark, "assess_fines")
    db = load_db(spark, root)
    path = os.path.join(out, "assessed_fines")
    po.assessed_fine_rows(db).write.parquet(path)
    assessed = spark.read.parquet(path)
    po.loans_with_assessed_fines(db, assessed).write.parquet(os.path.join(out, "loan_records"))
    po.too_large(assessed, "transaction_id", "fine_amount").write.parquet(os.path.join(out, "fines_too_large"))
    return assessed.select("transaction_id", "fine_amount")


def member_fine_totals(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Write the members table with recomputed fine totals, and apart the
    totals that its column cannot hold; return all totals."""
    out = out or run_dir(spark, "member_fine_totals")
    db = load_db(spark, root)
    path = os.path.join(out, "fine_totals")
    po.member_fine_totals(db, as_of).write.parquet(path)
    totals = spark.read.parquet(path)
    po.members_with_fine_totals(db, totals=totals).write.parquet(os.path.join(out, "members"))
    po.too_large(totals, "member_id", "total_fines").write.parquet(os.path.join(out, "totals_too_large"))
    return totals


def fines_and_fees_by_tier(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return po.fines_and_fees_by_tier(load_db(spark, root), as_of)


def transaction_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    return po.transaction_audit_trail(load_db(spark, root))
