"""Desk request jobs: resolving raw requests, recording borrows, and applying
a whole day of requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation.functions.clock import as_timestamp, today
from circulation.operators import desk, lending
from circulation.runtime import run_dir
from circulation.sources import load_db


def resolve_desk_requests(spark: SparkSession, root: str) -> DataFrame:
    return desk.resolve_desk_requests(load_db(spark, root)).select(
        "request_id", "member_id", "book_id", "staff_id", "action", "valid"
    )


def lend_within_limits(spark: SparkSession, root: str) -> DataFrame:
    return lending.lend_within_limits(load_db(spark, root))


def process_loans(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Record the valid borrow requests as loans; write them, the loan table
    with them appended and the book table with lowered stock; return the
    loans. Both tables are derived from the written loans, so they agree."""
    as_of = as_of or today()
    out = out or run_dir(spark, "process_loans")
    db = load_db(spark, root)
    borrows = desk.resolve_desk_requests(db).where(F.col("valid") & (F.col("action") == "borrow"))
    loans_path = os.path.join(out, "new_loans")
    desk.process_loans(db, borrows, as_of).loans.write.parquet(loans_path)
    new_loans = spark.read.parquet(loans_path)
    ts = as_timestamp(as_of)
    db["loan_records"].unionByName(desk.as_loan_rows(new_loans, ts)).write.parquet(os.path.join(out, "loan_records"))
    desk.lower_stock(db["books"], new_loans).write.parquet(os.path.join(out, "books"))
    return new_loans.select("request_id", "transaction_id", "member_id", "book_id", "staff_id", "transaction_date", "due_date")


def process_desk_requests(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Apply the day's desk requests; write the loan and book tables after the
    day and the per-request outcomes; return the outcomes."""
    as_of = as_of or today()
    out = out or run_dir(spark, "process_desk_requests")
    day = desk.process_desk_requests(load_db(spark, root), as_of)
    day.outcomes.write.parquet(os.path.join(out, "outcomes"))
    day.loan_table.write.parquet(os.path.join(out, "loan_records"))
    day.books.write.parquet(os.path.join(out, "books"))
    return spark.read.parquet(os.path.join(out, "outcomes"))


PROCESS_LOANS_SQL = """
WITH r AS (SELECT DISTINCT * FROM desk_requests),
     m AS (SELECT lower(trim(member_number)) AS k, min(member_id) AS id FROM members
           GROUP BY 1 HAVING count(DISTINCT member_id) = 1),
     b AS (SELECT lower(regexp_replace(isbn, '[- ]', '', 'g')) AS k, min(book_id) AS id FROM books
           GROUP BY 1 HAVING count(DISTINCT book_id) = 1),
     s AS (SELECT lower(employee_id) AS k, min(staff_id) AS id FROM staff
           GROUP BY 1 HAVING count(DISTINCT staff_id) = 1),
     v AS (SELECT r.request_id, m.id AS member_id, b.id AS book_id, s.id AS staff_id, r.loan_days
           FROM r JOIN m ON m.k = lower(trim(r.member_number))
                  JOIN b ON b.k = lower(regexp_replace(r.isbn, '[- ]', '', 'g'))
                  JOIN s ON s.k = lower(trim(r.employee_id))
           WHERE lower(trim(r.action)) = 'borrow')
SELECT request_id,
       (SELECT coalesce(max(transaction_id), 0) FROM loan_records) + row_number() OVER (ORDER BY request_id) AS transaction_id,
       member_id, book_id, staff_id, DATE '2024-03-01' AS transaction_date,
       DATE '2024-03-01' + coalesce(loan_days, 14) AS due_date
FROM v
"""
