"""Jobs that take in what other systems or desks hand over in one go: exported
loans, changes of members, and records to merge."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation.functions.clock import as_timestamp
from circulation.operators import editions, loan_import, member_changes
from circulation.operators.desk import lower_stock
from circulation.runtime import run_dir
from circulation.sources import load_db


def _written(df: DataFrame, *path: str) -> DataFrame:
    where = os.path.join(*path)
    df.write.parquet(where)
    return df.sparkSession.read.schema(df.schema).parquet(where)


def import_loan_export(spark: SparkSession, root: str, now=None, out: str | None = None) -> DataFrame:
    """Append the usable lines of a loan export to the loan table and lower the
    stock by its borrows; write the other lines apart, as given and with their
    reason. Returns what became of each line."""
    out, db = out or run_dir(spark, "import_loan_export"), load_db(spark, root)
    read = _written(loan_import.read_export(db, db["loan_export"]), out, "lines")
    good = read.where("reason is null")
    new = _written(loan_import.as_loans(db, good, ["line_id"], as_timestamp(now)), out, "new_loans")
    loans = db["loan_records"]
    loans.unionByName(new.select(*loans.columns)).write.parquet(os.path.join(out, "loan_records"))
    lower_stock(db["books"], new.where("transaction_type = 'Borrow'")).write.parquet(os.path.join(out, "books"))
    read.where("reason is not null").drop("loan").write.parquet(os.path.join(out, "rejected"))
    stored = F.when(F.col("reason").isNull(), F.col("loan"))
    return read.select("line_id", F.col("reason").isNull().alias("accepted"), "reason", stored.alias("stored")).select("line_id", "accepted", "reason", "stored.*")


def insert_whole_batches(spark: SparkSession, root: str, now=None, out: str | None = None) -> DataFrame:
    """Insert exported loans batch by batch: one unusable line refuses its whole
    batch. New ids follow the largest in use without gaps, by batch and line.
    Writes the loan table and the refused batches' bad lines; returns a row per batch."""
    out, db = out or run_dir(spark, "insert_whole_batches"), load_db(spark, root)
    read = _written(loan_import.read_export(db, db["loan_export"]), out, "lines")
    batches = read.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_rows"), F.count("reason").alias("bad_rows"))
    whole = batches.where("bad_rows = 0").select("batch_id")
    new = _written(loan_import.as_loans(db, read.join(whole, "batch_id", "left_semi"), ["batch_id", "line_id"], as_timestamp(now)), out, "new_loans")
    loans = db["loan_records"]
    loans.unionByName(new.select(*loans.columns)).write.parquet(os.path.join(out, "loan_records"))
    read.where("reason is not null").drop("loan").write.parquet(os.path.join(out, "refused"))
    first = new.groupBy("batch_id").agg(F.min("transaction_id").alias("first_transaction_id"))
    return batches.withColumn("applied", F.col("bad_rows") == 0).join(first, "batch_id", "left")


def apply_member_changes(spark: SparkSession, root: str, now=None, out: str | None = None) -> DataFrame:
    """Apply requested changes of members one after another; write the members
    afterwards and the refused changes; return what became of each change."""
    out, db = out or run_dir(spark, "apply_member_changes"), load_db(spark, root)
    done = member_changes.apply_member_changes(db, db["member_changes"], now)
    done.members.write.parquet(os.path.join(out, "members"))
    done.refused.write.parquet(os.path.join(out, "refused"))
    return _written(done.outcomes, out, "outcomes")


def merge_duplicate_books(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge books catalogued more than once under one ISBN; write the books,
    loans, holds and author links with moved references, and which record each
    removed book went to; return a summary per kept book."""
    out, db = out or run_dir(spark, "merge_duplicate_books"), load_db(spark, root)
    tables = editions.merge_duplicate_books(db, _written(editions.same_editions(db["books"]), out, "merged"))
    names = ("books", "loan_records", "reservations", "book_authors")
    stored = {n: _written(getattr(tables, n), out, n) for n in names}
    return editions.edition_summary(editions.MergedBooks(tables.merged, **stored))
