"""Taking over loans that another system exported as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulation.functions.text import iin
from circulation.operators.mutations import assign_ids
from circulation.runtime import small
from circulation.schema import TRANSACTION_TYPES

DATES = ("transaction_date", "due_date", "return_date")
REQUIRED = ("member_id", "book_id", "staff_id", "transaction_type", "transaction_date")
DAY = r"^[1-9]\d{3}-\d{2}-\d{2}\z"
AMOUNT = r"^\d+(\.\d{1,2})?\z"


def read_export(db, lines: DataFrame) -> DataFrame:
    """Each distinct line as it was given, with `loan` (the values to store) and `reason`, why it cannot be stored.

    Days are read as YYYY-MM-DD and amounts as digits with at most two more
    after a point; other text is `malformed`, empty text too. Then come
    `missing` values, an `unknown_type` or `unknown_reference`, and
    `date_order`, a due or return date before the loan. The first reason counts.
    """
    lines = lines.distinct()
    day = {c: F.when(F.col(c).rlike(DAY), F.col(c).try_cast("date")) for c in DATES}
    fine = F.when(F.col("fine_amount").rlike(AMOUNT), F.col("fine_amount").try_cast("decimal(8,2)"))
    kind = F.lower("transaction_type")
    typ = F.lit(None).cast("string")
    for name in TRANSACTION_TYPES:
        typ = F.when(kind == name.lower(), F.lit(name)).otherwise(typ)
    read = lines.withColumn("loan", F.struct(typ.alias("transaction_type"), *(day[c].alias(c) for c in DATES), fine.alias("fine_amount")))

    def any_of(conditions: list[Column]) -> Column:
        found = F.lit(False)
        for c in conditions:
            found = found | F.coalesce(c, F.lit(False))
        return found

    for table, key in (("members", "member_id"), ("books", "book_id"), ("staff", "staff_id")):
        read = read.join(small(db[table].select(key, F.lit(True).alias(f"has_{table}")), table), key, "left")
    reason = (
        F.when(any_of([F.col(c).isNotNull() & F.col("loan")[c].isNull() for c in (*DATES, "fine_amount")]), "malformed")
        .when(any_of([F.col(c).isNull() for c in REQUIRED]), "missing")
        .when(~iin("transaction_type", TRANSACTION_TYPES), "unknown_type")
        .when(any_of([F.col(f"has_{t}").isNull() for t in ("members", "books", "staff")]), "unknown_reference")
        .when(any_of([F.col("loan")[c] < F.col("loan.transaction_date") for c in ("due_date", "return_date")]), "date_order")
    )
    return read.select(*lines.columns, "loan", reason.alias("reason"))


def as_loans(db, read: DataFrame, order: list[str], now: Column) -> DataFrame:
    """Accepted lines as new rows of the loan table, with ids above the largest in use, and the line and batch they came from."""
    rows = read.select("line_id", "batch_id", "member_id", "book_id", "staff_id", "loan.*", "notes", now.alias("created_at"))
    return assign_ids(db["loan_records"], rows, "transaction_id", order)


_READ_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM loan_export),
     v AS (SELECT *,
             CASE WHEN regexp_full_match(transaction_date, '[1-9]\d{3}-\d{2}-\d{2}') THEN try_cast(transaction_date AS DATE) END AS td,
             CASE WHEN regexp_full_match(due_date, '[1-9]\d{3}-\d{2}-\d{2}') THEN try_cast(due_date AS DATE) END AS dd,
             CASE WHEN regexp_full_match(return_date, '[1-9]\d{3}-\d{2}-\d{2}') THEN try_cast(return_date AS DATE) END AS rd,
             CASE WHEN regexp_full_match(fine_amount, '\d+(\.\d{1,2})?') THEN try_cast(fine_amount AS DECIMAL(8,2)) END AS fa
           FROM e),
     x AS (SELECT *, CASE
             WHEN (transaction_date IS NOT NULL AND td IS NULL) OR (due_date IS NOT NULL AND dd IS NULL)
               OR (return_date IS NOT NULL AND rd IS NULL) OR (fine_amount IS NOT NULL AND fa IS NULL) THEN 'malformed'
             WHEN member_id IS NULL OR book_id IS NULL OR staff_id IS NULL OR transaction_type IS NULL OR td IS NULL THEN 'missing'
             WHEN lower(transaction_type) NOT IN ('borrow', 'return', 'renew') THEN 'unknown_type'
             WHEN member_id NOT IN (SELECT member_id FROM members) OR book_id NOT IN (SELECT book_id FROM books)
               OR staff_id NOT IN (SELECT staff_id FROM staff) THEN 'unknown_reference'
             WHEN dd < td OR rd < td THEN 'date_order' END AS reason FROM v)
"""

IMPORT_LOAN_EXPORT_SQL = _READ_SQL + """
SELECT line_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN upper(transaction_type[1]) || lower(transaction_type[2:]) END AS transaction_type,
       CASE WHEN reason IS NULL THEN td END AS transaction_date, CASE WHEN reason IS NULL THEN dd END AS due_date,
       CASE WHEN reason IS NULL THEN rd END AS return_date, CASE WHEN reason IS NULL THEN fa END AS fine_amount
FROM x
"""

INSERT_WHOLE_BATCHES_SQL = _READ_SQL + """,
     b AS (SELECT batch_id, count(*) AS n, count(reason) AS bad FROM x GROUP BY batch_id),
     i AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id, line_id) AS k FROM x
           WHERE batch_id IN (SELECT batch_id FROM b WHERE bad = 0))
SELECT batch_id, n AS batch_rows, bad AS bad_rows, bad = 0 AS applied,
       (SELECT coalesce(max(transaction_id), 0) FROM loan_records) + (SELECT min(k) FROM i WHERE i.batch_id = b.batch_id) AS first_transaction_id
FROM b
"""
