"""Validated ingest of arriving loan rows.

The stream drops exact redeliveries (stateful deduplication on the
transaction id, which exact copies share), then each micro-batch is checked
against the static member, book and staff tables and split: accepted rows
with their type in declared spelling, rejected rows with the first rule
they break. Both are written per batch id, so retries are idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from circulation.functions.text import declared_spelling
from circulation.schema import LOAN_RECORDS, TRANSACTION_TYPES
from circulation.streaming.sinks import read_batches, write_batch


def _flag(parent: DataFrame, key: str) -> DataFrame:
    return parent.select(key).distinct().withColumn(f"_has_{key}", F.lit(True))


def check_loans(rows: DataFrame, members: DataFrame, books: DataFrame, staff: DataFrame) -> DataFrame:
    """`rows` plus `reason`: the first rule a loan row breaks, or null."""
    j = (
        rows.join(_flag(members, "member_id"), "member_id", "left")
        .join(_flag(books, "book_id"), "book_id", "left")
        .join(F.broadcast(_flag(staff, "staff_id")), "staff_id", "left")
    )
    typ_ok = F.col("transaction_type").isin(*TRANSACTION_TYPES) | F.lower(F.col("transaction_type")).isin(
        *[t.lower() for t in TRANSACTION_TYPES]
    )
    reason: Column = F.lit(None).cast("string")
    checks = [
        (F.col("member_id").isNull(), "not_null:member_id"),
        (F.col("book_id").isNull(), "not_null:book_id"),
        (F.col("staff_id").isNull(), "not_null:staff_id"),
        (F.col("transaction_type").isNull(), "not_null:transaction_type"),
        (F.col("transaction_date").isNull(), "not_null:transaction_date"),
        (~typ_ok, "enum:transaction_type"),
        (F.col("_has_member_id").isNull(), "foreign_key:member_id"),
        (F.col("_has_book_id").isNull(), "foreign_key:book_id"),
        (F.col("_has_staff_id").isNull(), "foreign_key:staff_id"),
        (F.col("return_date") < F.col("transaction_date"), "check:chk_return_after_borrow"),
        (F.col("due_date") < F.col("transaction_date"), "check:chk_due_after_transaction"),
    ]
    expr = None
    for cond, name in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    reason = expr
    return j.withColumn("reason", reason).drop("_has_member_id", "_has_book_id", "_has_staff_id")


def start_ingest(
    loan_stream: DataFrame, members: DataFrame, books: DataFrame, staff: DataFrame, out_dir: str, checkpoint: str, available_now=True
) -> StreamingQuery:
    unique = loan_stream.dropDuplicates(["transaction_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = check_loans(batch, members, books, staff).persist()
        accepted = checked.where(F.col("reason").isNull()).withColumn(
            "transaction_type", declared_spelling("transaction_type", TRANSACTION_TYPES)
        )
        write_batch(accepted.select(*LOAN_RECORDS.names), out_dir, "accepted", batch_id)
        write_batch(checked.where(F.col("reason").isNotNull()).select(*LOAN_RECORDS.names, "reason"), out_dir, "rejected", batch_id)
        checked.unpersist()

    w = unique.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def ingest_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """`transaction_id, accepted, reason` for every ingested row."""
    acc = read_batches(spark, out_dir, "accepted", "transaction_id long").select(
        "transaction_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason")
    )
    rej = read_batches(spark, out_dir, "rejected", "transaction_id long, reason string").select(
        "transaction_id", F.lit(False).alias("accepted"), "reason"
    )
    return acc.unionByName(rej)


INGEST_LOAN_STREAM_SQL = """
WITH l AS (SELECT DISTINCT * FROM loan_records),
     r AS (SELECT transaction_id,
             CASE WHEN member_id IS NULL THEN 'not_null:member_id'
                  WHEN book_id IS NULL THEN 'not_null:book_id'
                  WHEN staff_id IS NULL THEN 'not_null:staff_id'
                  WHEN transaction_type IS NULL THEN 'not_null:transaction_type'
                  WHEN transaction_date IS NULL THEN 'not_null:transaction_date'
                  WHEN lower(transaction_type) NOT IN ('borrow', 'return', 'renew') THEN 'enum:transaction_type'
                  WHEN member_id NOT IN (SELECT member_id FROM members) THEN 'foreign_key:member_id'
                  WHEN book_id NOT IN (SELECT book_id FROM books) THEN 'foreign_key:book_id'
                  WHEN staff_id NOT IN (SELECT staff_id FROM staff) THEN 'foreign_key:staff_id'
                  WHEN return_date < transaction_date THEN 'check:chk_return_after_borrow'
                  WHEN due_date < transaction_date THEN 'check:chk_due_after_transaction' END AS reason
           FROM l)
SELECT transaction_id, reason IS NULL AS accepted, reason FROM r
"""
