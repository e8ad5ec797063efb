"""Predicates and clean-ups for loan rows.

An open loan is a `Borrow` row (any letter case, no extra spaces) with no
return date; its loan date is not filtered. Exact repeated loan rows are
copies of one transaction, so deduplicating by `transaction_id` after the
row-local filters is the cheap way to count each transaction once: only the
surviving rows are shuffled, and only by a uniformly spread key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulation.functions.clock import today
from circulation.functions.text import ieq


def as_date(d) -> Column:
    """A day as a column: a date, ISO text, or today (UTC) for None."""
    if d is None:
        d = today()
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d).cast("date")


def is_borrow() -> Column:
    return ieq("transaction_type", "Borrow")


def is_return() -> Column:
    return ieq("transaction_type", "Return")


def is_renew() -> Column:
    return ieq("transaction_type", "Renew")


def type_number() -> Column:
    """1 for Borrow, 2 for Return, 3 for Renew, 0 for any other or no type.
    Unlike text, a number can be deduplicated by hashing, without a sort."""
    return F.when(is_borrow(), 1).when(is_return(), 2).when(is_renew(), 3).otherwise(0)


def is_open() -> Column:
    return is_borrow() & F.col("return_date").isNull()


def is_overdue(as_of) -> Column:
    """Strictly past due on `as_of`; a null due date is never overdue."""
    return F.col("due_date") < as_date(as_of)


def days_overdue_floored(as_of) -> Column:
    """Days from due date to `as_of` when past due, else 0 (also for null)."""
    a = as_date(as_of)
    return F.when(F.col("due_date") < a, F.datediff(a, F.col("due_date"))).otherwise(F.lit(0)).cast("int")


def unique_loans(loans: DataFrame) -> DataFrame:
    """One row per transaction: repeated loan rows are exact copies."""
    return loans.dropDuplicates(["transaction_id"])


def open_loans(loans: DataFrame, *cols: str) -> DataFrame:
    df = loans.where(is_open())
    if cols:
        df = df.select(*cols)
    return unique_loans(df)
