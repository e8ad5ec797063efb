"""Merging books that were catalogued more than once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.operators.desk import isbn_key


@dataclass
class MergedBooks:
    """`merged`: which record each removed book went to (`book_id, kept_id`); the changed tables; and counts per kept book."""

    merged: DataFrame
    books: DataFrame
    loan_records: DataFrame
    reservations: DataFrame
    book_authors: DataFrame


def same_editions(books: DataFrame) -> DataFrame:
    """Each book that repeats another's ISBN, with the record to keep: `book_id, kept_id`.

    ISBNs are equal without hyphens and spaces and whatever the case; an empty one matches no other.
    """
    named = books.select("book_id", isbn_key(F.col("isbn")).alias("key")).where("key <> ''")
    kept = named.groupBy("key").agg(F.min("book_id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "kept_id")
    return named.join(kept, "key").where("book_id <> kept_id").select("book_id", "kept_id")


def merge_duplicate_books(db, merged: DataFrame | None = None) -> MergedBooks:
    """Keep the record with the smallest id of each edition, with its own details and the copies of all.

    Loans, holds and author links of the others move to it. Of links that then
    name the same author, the one of the smallest former book stays, and of its
    roles the first by name. `merged` may pass in `same_editions` as stored.
    """
    merged = merged if merged is not None else same_editions(db["books"])

    def moved(table: str) -> DataFrame:
        rows = db[table]
        return rows.join(merged, "book_id", "left").withColumns({"was": F.col("book_id"), "book_id": F.coalesce("kept_id", "book_id")}).select(*rows.columns, "was")

    books = db["books"]
    added = books.join(merged, "book_id").groupBy(F.col("kept_id").alias("book_id")).agg(F.sum("total_copies").alias("more"), F.sum("available_copies").alias("more_here"))
    kept = books.join(merged, "book_id", "left_anti").join(added, "book_id", "left")
    sums = {c: (F.col(c) + F.coalesce(more, F.lit(0))).cast("int") for c, more in (("total_copies", "more"), ("available_copies", "more_here"))}
    links = moved("book_authors")
    first = F.min(F.struct("was", F.col("author_role").isNull(), "author_role", "created_at")).alias("first")
    return MergedBooks(
        merged=merged,
        books=kept.withColumns(sums).select(*books.columns),
        loan_records=moved("loan_records").drop("was"),
        reservations=moved("reservations").drop("was"),
        book_authors=links.groupBy("book_id", "author_id").agg(first).select("book_id", "author_id", "first.author_role", "first.created_at"),
    )


def edition_summary(tables: MergedBooks) -> DataFrame:
    """Per kept book: how many records became one, the copies, and the authors, loans and holds it now has."""
    records = tables.merged.groupBy(F.col("kept_id").alias("book_id")).agg((F.count(F.lit(1)) + 1).alias("records"))
    out = tables.books.select("book_id", F.col("total_copies").cast("long"), F.col("available_copies").cast("long")).join(records, "book_id", "left")
    for table, key, name in ((tables.book_authors, "author_id", "authors"), (tables.loan_records, "transaction_id", "loans"), (tables.reservations, "reservation_id", "holds")):
        out = out.join(table.select("book_id", key).distinct().groupBy("book_id").agg(F.count(F.lit(1)).alias(name)), "book_id", "left")
    counts = (F.coalesce(c, F.lit(0)).alias(c) for c in ("authors", "loans", "holds"))
    return out.select("book_id", F.coalesce("records", F.lit(1)).cast("long").alias("records"), "total_copies", "available_copies", *counts)


MERGE_DUPLICATE_BOOKS_SQL = """
WITH k AS (SELECT book_id, total_copies, available_copies, lower(regexp_replace(isbn, '[- ]', '', 'g')) AS key FROM books),
     m AS (SELECT *, CASE WHEN key = '' THEN book_id ELSE min(book_id) OVER (PARTITION BY key) END AS kept FROM k),
     b AS (SELECT kept, count(*) AS records, sum(total_copies) AS total, sum(available_copies) AS available FROM m GROUP BY kept),
     a AS (SELECT kept, count(DISTINCT author_id) AS n FROM m JOIN book_authors USING (book_id) GROUP BY kept),
     l AS (SELECT kept, count(DISTINCT transaction_id) AS n FROM m JOIN loan_records USING (book_id) GROUP BY kept),
     h AS (SELECT kept, count(DISTINCT reservation_id) AS n FROM m JOIN reservations USING (book_id) GROUP BY kept)
SELECT b.kept AS book_id, records, CAST(total AS BIGINT) AS total_copies, CAST(available AS BIGINT) AS available_copies,
       coalesce(a.n, 0) AS authors, coalesce(l.n, 0) AS loans, coalesce(h.n, 0) AS holds
FROM b LEFT JOIN a ON a.kept = b.kept LEFT JOIN l ON l.kept = b.kept LEFT JOIN h ON h.kept = b.kept
"""
