"""Circulation views and desk reports.

Views over open loans (days overdue, fines accruing), the book catalog with
author lists, and the desk's lookup reports. Each function takes the
database mapping and returns a DataFrame; nothing is collected.

Plan shape: loan rows are filtered and projected first (the filters reach
the Parquet scan), deduplicated by transaction id, and only then joined to
members and books. Tier, category and publisher lookups are broadcast
because those are fixed-size lookup tables; joins to members and
books are left to adaptive execution, which broadcasts them only when their
measured size is small and otherwise shuffles, splitting the partition of a
hot book or member.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.functions.loans import (
    as_date,
    days_overdue_floored,
    is_open,
    is_overdue,
    open_loans,
    unique_loans,
)
from circulation.functions.text import folded_eq, full_name, iin
from circulation.runtime import small


FINE_TYPE = "decimal(16,2)"


def _members(db: Mapping[str, DataFrame], *extra: str) -> DataFrame:
    return db["members"].select("member_id", "member_number", full_name().alias("member_name"), *extra)


def currently_borrowed_books(db, as_of=None) -> DataFrame:
    """Open loans with their member and book, days overdue floored at zero."""
    loans = open_loans(db["loan_records"], "transaction_id", "member_id", "book_id", "transaction_date", "due_date")
    return (
        loans.join(_members(db), "member_id")
        .join(db["books"].select("book_id", "title", "isbn"), "book_id")
        .select(
            "transaction_id",
            "member_number",
            "member_name",
            "title",
            "isbn",
            "transaction_date",
            "due_date",
            days_overdue_floored(as_of).alias("days_overdue"),
        )
    )


CURRENTLY_BORROWED_BOOKS_SQL = """
WITH l AS (SELECT DISTINCT * FROM loan_records
           WHERE lower(transaction_type) = 'borrow' AND return_date IS NULL)
SELECT l.transaction_id, m.member_number, m.first_name || ' ' || m.last_name AS member_name,
       b.title, b.isbn, l.transaction_date, l.due_date,
       CAST(CASE WHEN l.due_date < DATE '2024-03-01'
                 THEN date_diff('day', l.due_date, DATE '2024-03-01') ELSE 0 END AS INTEGER) AS days_overdue
FROM l JOIN members m ON m.member_id = l.member_id JOIN books b ON b.book_id = l.book_id
"""


def borrowed_books_signed(db, as_of=None) -> DataFrame:
    """Open loans with signed days overdue: negative while not yet due, null
    without a due date."""
    a = as_date(as_of)
    loans = open_loans(db["loan_records"], "transaction_id", "member_id", "book_id", "due_date")
    return (
        loans.join(_members(db), "member_id")
        .join(db["books"].select("book_id", "title"), "book_id")
        .select(
            "transaction_id",
            "member_number",
            "member_name",
            "title",
            "due_date",
            F.datediff(a, F.col("due_date")).cast("int").alias("days_overdue"),
        )
    )


BORROWED_BOOKS_SIGNED_SQL = """
WITH l AS (SELECT DISTINCT * FROM loan_records
           WHERE lower(transaction_type) = 'borrow' AND return_date IS NULL)
SELECT l.transaction_id, m.member_number, m.first_name || ' ' || m.last_name AS member_name,
       b.title, l.due_date, CAST(date_diff('day', l.due_date, DATE '2024-03-01') AS INTEGER) AS days_overdue
FROM l JOIN members m ON m.member_id = l.member_id JOIN books b ON b.book_id = l.book_id
"""


def fines_due_rows(db, as_of=None) -> DataFrame:
    """Open loans whose member, tier and book exist, with `member_id` and the
    fine accruing at `as_of`."""
    loans = open_loans(db["loan_records"], "transaction_id", "member_id", "book_id", "due_date")
    tiers = small(db["member_types"].select("type_id", "fine_per_day"), "member_types")
    return (
        loans.join(_members(db, "type_id"), "member_id")
        .join(tiers, "type_id")
        .join(db["books"].select("book_id", "title"), "book_id")
        .select(
            "transaction_id",
            "member_id",
            "member_number",
            "member_name",
            "title",
            "due_date",
            (days_overdue_floored(as_of) * F.col("fine_per_day")).cast(FINE_TYPE).alias("fine_due"),
        )
    )


def fines_due(db, as_of=None) -> DataFrame:
    """Fine accruing on each open loan: days overdue times the member's current
    tier daily rate, exact decimal, zero fines kept."""
    return fines_due_rows(db, as_of).select(
        "transaction_id", "member_number", "member_name", "title", "due_date", "fine_due"
    )


FINES_DUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM loan_records
           WHERE lower(transaction_type) = 'borrow' AND return_date IS NULL)
SELECT l.transaction_id, m.member_number, m.first_name || ' ' || m.last_name AS member_name,
       b.title, l.due_date,
       CAST(CASE WHEN l.due_date < DATE '2024-03-01'
                 THEN date_diff('day', l.due_date, DATE '2024-03-01') ELSE 0 END * t.fine_per_day
            AS DECIMAL(16,2)) AS fine_due
FROM l JOIN members m ON m.member_id = l.member_id
       JOIN member_types t ON t.type_id = m.type_id
       JOIN books b ON b.book_id = l.book_id
"""


def fines_all_transactions(db, as_of=None) -> DataFrame:
    """Fine view over every loan row of any type: a row past due without a
    return date accrues, whatever its type."""
    a = as_date(as_of)
    loans = unique_loans(db["loan_records"].select("transaction_id", "member_id", "book_id", "due_date", "return_date"))
    tiers = small(db["member_types"].select("type_id", "fine_per_day"), "member_types")
    accrues = F.col("return_date").isNull() & (F.col("due_date") < a)
    fine = F.when(accrues, F.datediff(a, F.col("due_date")) * F.col("fine_per_day")).otherwise(F.lit(0))
    return (
        loans.join(db["members"].select("member_id", "member_number", "type_id"), "member_id")
        .join(tiers, "type_id")
        .join(db["books"].select("book_id", "title"), "book_id")
        .select("transaction_id", "member_number", "title", fine.cast(FINE_TYPE).alias("fine_due"))
    )


FINES_ALL_TRANSACTIONS_SQL = """
WITH l AS (SELECT DISTINCT * FROM loan_records)
SELECT l.transaction_id, m.member_number, b.title,
       CAST(CASE WHEN l.return_date IS NULL AND l.due_date < DATE '2024-03-01'
                 THEN date_diff('day', l.due_date, DATE '2024-03-01') * t.fine_per_day ELSE 0 END
            AS DECIMAL(16,2)) AS fine_due
FROM l JOIN members m ON m.member_id = l.member_id
       JOIN member_types t ON t.type_id = m.type_id
       JOIN books b ON b.book_id = l.book_id
"""


def author_lists(db) -> DataFrame:
    """`book_id, authors`: linked author names joined by ', ' in ascending
    author id; a link listed twice counts once, unknown authors are skipped.

    The names are aggregated per book on the bridge table before any join to
    books, so the catalog join is one row per book.
    """
    links = db["book_authors"].select("book_id", "author_id")
    names = db["authors"].select("author_id", full_name().alias("name"))
    return (
        links.join(names, "author_id")
        .groupBy("book_id")
        .agg(F.collect_set(F.struct("author_id", "name")).alias("names"))
        .select(
            "book_id",
            F.array_join(F.transform(F.array_sort("names"), lambda x: x["name"]), ", ").alias("authors"),
        )
    )


def book_catalog(db) -> DataFrame:
    """Every book once with its authors, category and publisher names."""
    cats = small(db["categories"].select("category_id", "category_name"), "categories")
    pubs = small(db["publishers"].select("publisher_id", "publisher_name"), "publishers")
    books = db["books"].select(
        "book_id",
        "isbn",
        "title",
        "publication_date",
        "pages",
        "total_copies",
        "available_copies",
        "category_id",
        "publisher_id",
    )
    return (
        books.join(author_lists(db), "book_id", "left")
        .join(cats, "category_id", "left")
        .join(pubs, "publisher_id", "left")
        .select(
            "book_id",
            "isbn",
            "title",
            "authors",
            "category_name",
            "publisher_name",
            "publication_date",
            "pages",
            "total_copies",
            "available_copies",
        )
    )


_AUTHOR_LISTS_SQL = """
WITH links AS (SELECT DISTINCT ba.book_id, ba.author_id, a.first_name || ' ' || a.last_name AS name
               FROM book_authors ba JOIN authors a ON a.author_id = ba.author_id),
     al AS (SELECT book_id, string_agg(name, ', ' ORDER BY author_id) AS authors FROM links GROUP BY book_id)
"""

BOOK_CATALOG_SQL = _AUTHOR_LISTS_SQL + """
SELECT b.book_id, b.isbn, b.title, al.authors, c.category_name, p.publisher_name,
       b.publication_date, b.pages, b.total_copies, b.available_copies
FROM books b LEFT JOIN al ON al.book_id = b.book_id
     LEFT JOIN categories c ON c.category_id = b.category_id
     LEFT JOIN publishers p ON p.publisher_id = b.publisher_id
"""


def book_catalog_brief(db) -> DataFrame:
    """Short catalog without publishers."""
    cats = small(db["categories"].select("category_id", "category_name"), "categories")
    books = db["books"].select("book_id", "title", "available_copies", "total_copies", "category_id")
    return (
        books.join(author_lists(db), "book_id", "left")
        .join(cats, "category_id", "left")
        .select("book_id", "title", "authors", "category_name", "available_copies", "total_copies")
    )


BOOK_CATALOG_BRIEF_SQL = _AUTHOR_LISTS_SQL + """
SELECT b.book_id, b.title, al.authors, c.category_name, b.available_copies, b.total_copies
FROM books b LEFT JOIN al ON al.book_id = b.book_id
     LEFT JOIN categories c ON c.category_id = b.category_id
"""


def available_books_by_category(db, category: str = "crime fiction") -> DataFrame:
    """In-stock books of every category whose name equals `category`
    ignoring case and accents (not surrounding spaces)."""
    cats = small(db["categories"].where(folded_eq("category_name", category)).select("category_id"), "categories")
    return (
        db["books"]
        .where(F.col("available_copies") > 0)
        .select("book_id", "title", "available_copies", "category_id")
        .join(cats, "category_id", "left_semi")
        .select("book_id", "title", "available_copies")
    )


AVAILABLE_BOOKS_BY_CATEGORY_SQL = """
SELECT b.book_id, b.title, b.available_copies FROM books b
WHERE b.available_copies > 0 AND b.category_id IN (
  SELECT category_id FROM categories
  WHERE lower(strip_accents(category_name)) = lower(strip_accents('crime fiction')))
"""


def member_borrowing_history(db, member_number: str = "M000000002") -> DataFrame:
    """All loan rows of the member(s) with that number (ignoring case),
    newest first, ties by transaction id."""
    members = db["members"].where(F.lower("member_number") == F.lower(F.lit(member_number)))
    rows = (
        db["loan_records"]
        .select("transaction_id", "member_id", "book_id", "transaction_date", "return_date")
        .join(members.select("member_id", "member_number"), "member_id")
    )
    return (
        unique_loans(rows)
        .join(db["books"].select("book_id", "title"), "book_id")
        .select("transaction_id", "member_number", "title", "transaction_date", "return_date")
        .orderBy(F.desc("transaction_date"), F.asc("transaction_id"))
    )


MEMBER_BORROWING_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM loan_records)
SELECT l.transaction_id, m.member_number, b.title, l.transaction_date, l.return_date
FROM l JOIN members m ON m.member_id = l.member_id JOIN books b ON b.book_id = l.book_id
WHERE lower(m.member_number) = lower('M000000002')
ORDER BY l.transaction_date DESC, l.transaction_id
"""


def books_by_author(db, author_full_name) -> DataFrame:
    """Books linked in any role to any author whose full name matches,
    namesakes included: one row per (author, book) link."""
    authors = db["authors"].where(folded_eq(full_name(), author_full_name)).select("author_id")
    links = db["book_authors"].select("author_id", "book_id").join(authors, "author_id", "left_semi").distinct()
    return links.join(db["books"].select("book_id", "title", "publication_date"), "book_id").select(
        "author_id", "book_id", "title", "publication_date"
    )


BOOKS_BY_AUTHOR_SQL = """
WITH target AS (SELECT first_name || ' ' || last_name AS n FROM authors WHERE author_id = 1),
     hits AS (SELECT a.author_id FROM authors a, target
              WHERE lower(strip_accents(a.first_name || ' ' || a.last_name)) = lower(strip_accents(target.n))),
     links AS (SELECT DISTINCT author_id, book_id FROM book_authors WHERE author_id IN (SELECT author_id FROM hits))
SELECT l.author_id, l.book_id, b.title, b.publication_date FROM links l JOIN books b ON b.book_id = l.book_id
"""


def most_popular_books(db, k: int = 10, types: Iterable[str] = ("Borrow",)) -> DataFrame:
    """Top `k` books by number of loan rows of the given types (case-
    insensitive); ties by book id. A returned loan is a `Return` row and no
    longer counts as a borrow. Books never borrowed are absent.

    Counting is partial-aggregated before the shuffle by book, so a very busy
    book costs one row per map task; the top-k keeps only `k` rows per task.
    """
    loans = unique_loans(db["loan_records"].where(iin("transaction_type", types)).select("transaction_id", "book_id"))
    counts = loans.groupBy("book_id").agg(F.count("*").alias("borrow_count"))
    return (
        counts.join(db["books"].select("book_id", "title"), "book_id")
        .select("book_id", "title", "borrow_count")
        .orderBy(F.desc("borrow_count"), F.asc("book_id"))
        .limit(k)
    )


MOST_POPULAR_BOOKS_SQL = """
WITH l AS (SELECT DISTINCT transaction_id, book_id FROM loan_records WHERE lower(transaction_type) = 'borrow')
SELECT b.book_id, b.title, count(*) AS borrow_count FROM l JOIN books b ON b.book_id = l.book_id
GROUP BY b.book_id, b.title ORDER BY borrow_count DESC, b.book_id LIMIT 10
"""


def members_with_overdue_books(db, as_of=None) -> DataFrame:
    """Each member with at least one open loan past due, listed once."""
    late = db["loan_records"].where(is_open() & is_overdue(as_of)).select("member_id")
    return db["members"].join(late, "member_id", "left_semi").select(
        "member_id", "member_number", "first_name", "last_name", "email"
    )


MEMBERS_WITH_OVERDUE_BOOKS_SQL = """
SELECT member_id, member_number, first_name, last_name, email FROM members
WHERE member_id IN (SELECT member_id FROM loan_records
                    WHERE lower(transaction_type) = 'borrow' AND return_date IS NULL
                      AND due_date < DATE '2024-03-01')
"""

COUNTED_TABLES = (
    "categories",
    "publishers",
    "authors",
    "books",
    "book_authors",
    "member_types",
    "members",
    "staff",
    "loan_records",
    "reservations",
    "stock_feed",
    "desk_requests",
)


def table_counts(db, tables: Iterable[str] = COUNTED_TABLES) -> DataFrame:
    """Labelled exact row counts, repeated and dirty rows included."""
    parts = [db[t].agg(F.count(F.lit(1)).alias("record_count")).select(F.lit(t).alias("table_name"), "record_count") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS record_count FROM {t}" for t in COUNTED_TABLES
)
