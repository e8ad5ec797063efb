"""Report jobs over a dataset root. `as_of` is the day that overdue days and fines are counted to, by default today (UTC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from circulation.operators import reports as r
from circulation.sources import load_db


def currently_borrowed_books(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return r.currently_borrowed_books(load_db(spark, root), as_of)


def borrowed_books_signed(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return r.borrowed_books_signed(load_db(spark, root), as_of)


def fines_due(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return r.fines_due(load_db(spark, root), as_of)


def fines_all_transactions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return r.fines_all_transactions(load_db(spark, root), as_of)


def book_catalog(spark: SparkSession, root: str) -> DataFrame:
    return r.book_catalog(load_db(spark, root))


def book_catalog_brief(spark: SparkSession, root: str) -> DataFrame:
    return r.book_catalog_brief(load_db(spark, root))


def available_books_by_category(spark: SparkSession, root: str) -> DataFrame:
    return r.available_books_by_category(load_db(spark, root), "crime fiction")


def member_borrowing_history(spark: SparkSession, root: str) -> DataFrame:
    return r.member_borrowing_history(load_db(spark, root), "M000000002")


def most_popular_books(spark: SparkSession, root: str) -> DataFrame:
    return r.most_popular_books(load_db(spark, root), 10, ("Borrow",))


def members_with_overdue_books(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return r.members_with_overdue_books(load_db(spark, root), as_of)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return r.table_counts(load_db(spark, root))
