"""Usage statistics over the loan history.

Monthly loan counts by category, author popularity, per-member activity,
reminder lists, and approximate distinct-borrower and return-delay figures.
Every aggregate is partial-aggregated before its shuffle, so the busiest
book or member costs one row per map task, and the approximate ones keep
bounded sketches (HLL sketches, quantile summaries) per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circulation.functions.loans import as_date, is_borrow, is_open, is_return, open_loans, type_number, unique_loans
from circulation.functions.text import full_name, ieq, iin
from circulation.runtime import small
from circulation.schema import TRANSACTION_TYPES


def _counted_loans(db) -> DataFrame:
    """Unique loan rows of a known type (any letter case) for known books,
    with the book's category."""
    loans = unique_loans(
        db["loan_records"].where(iin("transaction_type", TRANSACTION_TYPES)).select("transaction_id", "book_id", "member_id", "transaction_date")
    )
    return loans.join(db["books"].select("book_id", "category_id"), "book_id")


def usage_statistics_rollup(db) -> DataFrame:
    """Loan counts per (month, category), per month, and overall.

    A rollup over (month, category_id); `grouping_id` tells a subtotal row
    from a group whose category is genuinely null."""
    loans = _counted_loans(db).withColumn("month", F.trunc("transaction_date", "month"))
    g = loans.rollup("month", "category_id").agg(F.count(F.lit(1)).alias("loan_count"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "month_category").when(F.col("_g") == 1, "month").otherwise("all")
    return g.select(level.alias("level"), "month", "category_id", "loan_count")


USAGE_STATISTICS_ROLLUP_SQL = """
WITH l AS (SELECT DISTINCT transaction_id, book_id, transaction_date FROM loan_records
           WHERE lower(transaction_type) IN ('borrow', 'return', 'renew')),
     x AS (SELECT date_trunc('month', l.transaction_date)::DATE AS month, b.category_id
           FROM l JOIN books b ON b.book_id = l.book_id)
SELECT 'month_category' AS level, month, category_id, count(*) AS loan_count FROM x GROUP BY month, category_id
UNION ALL SELECT 'month', month, NULL, count(*) FROM x GROUP BY month
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM x
"""


def popular_authors(db, top_ranks: int = 10) -> DataFrame:
    """Authors ranked by borrows of the books linked to them (dense rank, equal
    counts share a rank); every author within the top `top_ranks` ranks.

    Borrows are counted per book first, then spread over the distinct
    (book, author) links. The rank threshold comes from the `top_ranks`
    largest distinct counts (a distributed top-k), so no window covers all
    authors; the final rank is a join with those few counts."""
    borrows = unique_loans(db["loan_records"].where(is_borrow()).select("transaction_id", "book_id"))
    per_book = borrows.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    links = db["book_authors"].select("book_id", "author_id").distinct()
    per_author = (
        links.join(per_book, "book_id")
        .groupBy("author_id")
        .agg(F.sum("n").alias("borrow_count"))
        .join(db["authors"].select("author_id", full_name().alias("author_name")), "author_id")
        .where(F.col("borrow_count") > 0)
    )
    top_counts = per_author.select("borrow_count").distinct().orderBy(F.desc("borrow_count")).limit(top_ranks)
    ranks = F.broadcast(top_counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("borrow_count"))).cast("int")))
    return per_author.join(ranks, "borrow_count").select("author_id", "author_name", F.col("borrow_count").cast("long"), "rank")


POPULAR_AUTHORS_SQL = """
WITH l AS (SELECT DISTINCT transaction_id, book_id FROM loan_records WHERE lower(transaction_type) = 'borrow'),
     links AS (SELECT DISTINCT book_id, author_id FROM book_authors),
     c AS (SELECT a.author_id, a.first_name || ' ' || a.last_name AS author_name, count(*) AS borrow_count
           FROM l JOIN links k ON k.book_id = l.book_id JOIN authors a ON a.author_id = k.author_id
           GROUP BY a.author_id, a.first_name, a.last_name),
     r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY borrow_count DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def member_activity(db, as_of=None) -> DataFrame:
    """Per member: loans of any type, borrows, returns, renewals, open and
    overdue loans, and first and last loan dates (0 and null when none)."""
    a = as_date(as_of)
    rows = db["loan_records"].select(
        "transaction_id", "member_id", "transaction_date", "due_date", type_number().alias("type"), is_open().alias("open")
    )
    loans = unique_loans(rows)

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    per = loans.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("loans"),
        n(F.col("type") == 1).alias("borrows"),
        n(F.col("type") == 2).alias("returns"),
        n(F.col("type") == 3).alias("renews"),
        n(F.col("open")).alias("open_loans"),
        n(F.col("open") & (F.col("due_date") < a)).alias("overdue_loans"),
        F.min("transaction_date").alias("first_loan_date"),
        F.max("transaction_date").alias("last_loan_date"),
    )
    counts = ["loans", "borrows", "returns", "renews", "open_loans", "overdue_loans"]
    return (
        db["members"]
        .select("member_id")
        .join(per, "member_id", "left")
        .select(
            "member_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
            "first_loan_date",
            "last_loan_date",
        )
    )


MEMBER_ACTIVITY_SQL = """
WITH l AS (SELECT DISTINCT * FROM loan_records),
     p AS (SELECT member_id, count(*) AS loans,
             count(*) FILTER (WHERE lower(transaction_type) = 'borrow') AS borrows,
             count(*) FILTER (WHERE lower(transaction_type) = 'return') AS returns,
             count(*) FILTER (WHERE lower(transaction_type) = 'renew') AS renews,
             count(*) FILTER (WHERE lower(transaction_type) = 'borrow' AND return_date IS NULL) AS open_loans,
             count(*) FILTER (WHERE lower(transaction_type) = 'borrow' AND return_date IS NULL
                                AND due_date < DATE '2024-03-01') AS overdue_loans,
             min(transaction_date) AS first_loan_date, max(transaction_date) AS last_loan_date
           FROM l GROUP BY member_id)
SELECT m.member_id, coalesce(loans, 0), coalesce(borrows, 0), coalesce(returns, 0), coalesce(renews, 0),
       coalesce(open_loans, 0), coalesce(overdue_loans, 0), first_loan_date, last_loan_date
FROM members m LEFT JOIN p ON p.member_id = m.member_id
"""


def due_and_hold_reminders(db, as_of=None, days: int = 3) -> DataFrame:
    """Open loans due, and active holds expiring, from `as_of` to `as_of +
    days` inclusive, with the member's email."""
    a = as_date(as_of)
    end = F.date_add(a, days)
    due = unique_loans(
        db["loan_records"]
        .where(is_open() & F.col("due_date").between(a, end))
        .select("transaction_id", "member_id", "due_date")
    ).select(F.lit("due_soon").alias("kind"), F.col("transaction_id").alias("item_id"), "member_id", F.col("due_date").alias("remind_date"))
    holds = (
        db["reservations"]
        .where(ieq("status", "Active") & F.col("expiry_date").between(a, end))
        .select(
            F.lit("hold_expiring").alias("kind"),
            F.col("reservation_id").alias("item_id"),
            "member_id",
            F.col("expiry_date").alias("remind_date"),
        )
    )
    return due.unionByName(holds).join(db["members"].select("member_id", "email"), "member_id").select(
        "kind", "item_id", "member_id", "email", "remind_date"
    )


DUE_AND_HOLD_REMINDERS_SQL = """
WITH l AS (SELECT DISTINCT transaction_id, member_id, due_date FROM loan_records
           WHERE lower(transaction_type) = 'borrow' AND return_date IS NULL
             AND due_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-04'),
     x AS (SELECT 'due_soon' AS kind, transaction_id AS item_id, member_id, due_date AS remind_date FROM l
           UNION ALL
           SELECT 'hold_expiring', reservation_id, member_id, expiry_date FROM reservations
           WHERE lower(status) = 'active' AND expiry_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-04')
SELECT x.kind, x.item_id, x.member_id, m.email, x.remind_date FROM x JOIN members m ON m.member_id = x.member_id
"""


def approx_distinct_borrowers_by_month(db, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct borrowing members per (month, category).

    Uses mergeable HLL sketches (`hll_sketch_agg`): small groups are kept as
    exact coupon lists, large ones as 2^lg_config_k registers (relative error
    about 0.3% at the default), so every estimate stays well within a few
    percent while each group's state is bounded. Repeated rows cannot change
    a distinct count, so no deduplication shuffle is needed."""
    loans = (
        db["loan_records"]
        .where(iin("transaction_type", TRANSACTION_TYPES))
        .select("book_id", "member_id", F.trunc("transaction_date", "month").alias("month"))
        .join(db["books"].select("book_id", "category_id"), "book_id")
    )
    return loans.groupBy("month", "category_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_config_k)).cast("double").alias("distinct_members")
    )


APPROX_DISTINCT_BORROWERS_BY_MONTH_EXACT_SQL = """
SELECT date_trunc('month', l.transaction_date)::DATE AS month, b.category_id,
       CAST(count(DISTINCT l.member_id) AS DOUBLE) AS distinct_members
FROM loan_records l JOIN books b ON b.book_id = l.book_id
WHERE lower(l.transaction_type) IN ('borrow', 'return', 'renew')
GROUP BY 1, 2
"""


def approx_return_delay_quantiles(db, accuracy: int = 10000) -> DataFrame:
    """Per category: number of returned loans and approximate median and 90th
    percentile of days from loan to return (rank error about n/accuracy)."""
    loans = unique_loans(
        db["loan_records"]
        .where(is_return() & F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("transaction_date")))
        .select("transaction_id", "book_id", F.datediff("return_date", "transaction_date").alias("delay"))
    ).join(db["books"].select("book_id", "category_id"), "book_id")
    return loans.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("delay", 0.9, accuracy).cast("double").alias("p90"),
    )


RETURN_DELAYS_SQL = """
WITH l AS (SELECT DISTINCT transaction_id, book_id, date_diff('day', transaction_date, return_date) AS delay
           FROM loan_records
           WHERE lower(transaction_type) = 'return' AND return_date IS NOT NULL AND return_date >= transaction_date)
SELECT b.category_id, l.delay FROM l JOIN books b ON b.book_id = l.book_id
"""


def hold_pressure(db, as_of=None) -> DataFrame:
    """Books whose active, unexpired holds exceed the copies on the shelf:
    `book_id, title, active_holds, available_copies, shortfall`, where the
    shortfall is holds minus available copies (negative stock counts as 0).
    A list for acquisitions. Holds are counted per book with a partial
    aggregate, so the most-held book costs one row per map task."""
    a = as_date(as_of)
    holds = (
        db["reservations"]
        .where(ieq("status", "Active") & (F.col("expiry_date") >= a))
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("active_holds"))
    )
    shelf = F.greatest(F.col("available_copies"), F.lit(0))
    return (
        holds.join(db["books"].select("book_id", "title", "available_copies"), "book_id")
        .where(F.col("active_holds") > shelf)
        .select(
            "book_id",
            "title",
            "active_holds",
            "available_copies",
            (F.col("active_holds") - shelf).cast("long").alias("shortfall"),
        )
    )


HOLD_PRESSURE_SQL = """
WITH h AS (SELECT book_id, count(*) AS active_holds FROM reservations
           WHERE lower(status) = 'active' AND expiry_date >= DATE '2024-03-01' GROUP BY book_id)
SELECT b.book_id, b.title, h.active_holds, b.available_copies,
       h.active_holds - greatest(b.available_copies, 0) AS shortfall
FROM h JOIN books b ON b.book_id = h.book_id
WHERE h.active_holds > greatest(b.available_copies, 0)
"""

# Age bands of overdue loans, in days past due: (label, first day, last day).
OVERDUE_BANDS = (("1-7", 1, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91+", 91, None))


def overdue_aging(db, as_of=None) -> DataFrame:
    """Open overdue loans per membership tier and age band (days past due:
    1-7, 8-30, 31-90, 91+), with the fines accruing on them:
    `type_id, band, loans, fines_due`. Loans whose member or tier is unknown
    are left out, as in the fines view."""
    a = as_date(as_of)
    loans = open_loans(db["loan_records"].where(F.col("due_date") < a), "transaction_id", "member_id", "book_id", "due_date")
    tiers = small(db["member_types"].select("type_id", "fine_per_day"), "member_types")
    rows = loans.join(db["members"].select("member_id", "type_id"), "member_id").join(tiers, "type_id").join(db["books"].select("book_id"), "book_id")
    days = F.datediff(a, F.col("due_date"))
    band = None
    for label, lo, hi in OVERDUE_BANDS:
        cond = days >= lo if hi is None else days.between(lo, hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return rows.groupBy("type_id", band.alias("band")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum(days * F.col("fine_per_day")).cast("decimal(28,2)").alias("fines_due")
    )


OVERDUE_AGING_SQL = """
WITH l AS (SELECT DISTINCT transaction_id, member_id, book_id, due_date FROM loan_records
           WHERE lower(transaction_type) = 'borrow' AND return_date IS NULL AND due_date < DATE '2024-03-01'),
     x AS (SELECT m.type_id, date_diff('day', l.due_date, DATE '2024-03-01') AS d, t.fine_per_day
           FROM l JOIN members m ON m.member_id = l.member_id JOIN member_types t ON t.type_id = m.type_id
                  JOIN books b ON b.book_id = l.book_id)
SELECT type_id,
       CASE WHEN d <= 7 THEN '1-7' WHEN d <= 30 THEN '8-30' WHEN d <= 90 THEN '31-90' ELSE '91+' END AS band,
       count(*) AS loans, CAST(sum(d * fine_per_day) AS DECIMAL(28,2)) AS fines_due
FROM x GROUP BY 1, 2
"""


def staff_desk_activity(db) -> DataFrame:
    """Loan rows handled per employee and month, by type:
    `staff_id, employee_id, month, borrows, returns, renews, other`. Rows of
    unknown staff are left out; dirty type spellings count as `other`."""
    loans = unique_loans(db["loan_records"].select("transaction_id", "staff_id", "transaction_date", type_number().alias("type")))
    types = enumerate(("other", "borrows", "returns", "renews"))
    per = loans.groupBy("staff_id", F.trunc("transaction_date", "month").alias("month")).agg(
        *(F.count(F.when(F.col("type") == i, F.lit(1))).alias(name) for i, name in types)
    )
    staff = small(db["staff"].select("staff_id", "employee_id"), "staff")
    return per.join(staff, "staff_id").select("staff_id", "employee_id", "month", "borrows", "returns", "renews", "other")


STAFF_DESK_ACTIVITY_SQL = """
WITH l AS (SELECT DISTINCT transaction_id, staff_id, transaction_type, transaction_date FROM loan_records)
SELECT s.staff_id, s.employee_id, date_trunc('month', l.transaction_date)::DATE AS month,
       count(*) FILTER (WHERE lower(transaction_type) = 'borrow') AS borrows,
       count(*) FILTER (WHERE lower(transaction_type) = 'return') AS returns,
       count(*) FILTER (WHERE lower(transaction_type) = 'renew') AS renews,
       count(*) FILTER (WHERE transaction_type IS NULL OR lower(transaction_type) NOT IN ('borrow', 'return', 'renew')) AS other
FROM l JOIN staff s ON s.staff_id = l.staff_id
GROUP BY 1, 2, 3
"""
