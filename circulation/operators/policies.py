"""Lending policies: due dates by tier, borrowing limits, renewals, the hold
queue, expiry of holds and memberships, fine assessment and fine totals.

All dates come from the `as_of` argument, by default today (UTC), so a
job can be re-run for any day and gives the same answer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.functions.clock import as_timestamp
from circulation.functions.loans import as_date, is_open, open_loans, unique_loans
from circulation.functions.ranking import with_positions
from circulation.functions.text import full_name, ieq
from circulation.operators.reports import FINE_TYPE, fines_due_rows
from circulation.runtime import small


def _tiers(db, *cols: str) -> DataFrame:
    return small(db["member_types"].select("type_id", *cols), "member_types")


def tier_due_dates(db) -> DataFrame:
    """Due date each loan should have under its member's tier loan period,
    beside the stored one; `matches` is null when no due date is stored."""
    loans = unique_loans(db["loan_records"].select("transaction_id", "member_id", "transaction_date", "due_date"))
    tier_due = F.date_add(F.col("transaction_date"), F.col("loan_period_days"))
    return (
        loans.join(db["members"].select("member_id", "type_id"), "member_id")
        .join(_tiers(db, "loan_period_days"), "type_id")
        .select(
            "transaction_id",
            "due_date",
            tier_due.alias("tier_due_date"),
            (F.col("due_date") == tier_due).alias("matches"),
        )
    )


TIER_DUE_DATES_SQL = """
WITH l AS (SELECT DISTINCT * FROM loan_records)
SELECT l.transaction_id, l.due_date, l.transaction_date + t.loan_period_days AS tier_due_date,
       l.due_date = l.transaction_date + t.loan_period_days AS matches
FROM l JOIN members m ON m.member_id = l.member_id JOIN member_types t ON t.type_id = m.type_id
"""


def borrowing_limits(db) -> DataFrame:
    """Per member with a known tier: open loans, the tier cap, slots left and
    whether the member may borrow now (active and under the cap)."""
    n = open_loans(db["loan_records"], "transaction_id", "member_id").groupBy("member_id").agg(
        F.count(F.lit(1)).alias("open_loans")
    )
    open_n = F.coalesce(F.col("open_loans"), F.lit(0)).cast("long")
    return (
        db["members"]
        .select("member_id", "type_id", "status")
        .join(_tiers(db, "max_books_allowed"), "type_id")
        .join(n, "member_id", "left")
        .select(
            "member_id",
            open_n.alias("open_loans"),
            "max_books_allowed",
            F.greatest(F.col("max_books_allowed") - open_n, F.lit(0)).cast("long").alias("slots_left"),
            (F.coalesce(ieq("status", "Active"), F.lit(False)) & (open_n < F.col("max_books_allowed"))).alias(
                "can_borrow"
            ),
        )
    )


BORROWING_LIMITS_SQL = """
WITH l AS (SELECT DISTINCT transaction_id, member_id FROM loan_records
           WHERE lower(transaction_type) = 'borrow' AND return_date IS NULL),
     n AS (SELECT member_id, count(*) AS n FROM l GROUP BY member_id)
SELECT m.member_id, coalesce(n.n, 0) AS open_loans, t.max_books_allowed,
       greatest(t.max_books_allowed - coalesce(n.n, 0), 0) AS slots_left,
       coalesce(lower(m.status) = 'active', false) AND coalesce(n.n, 0) < t.max_books_allowed AS can_borrow
FROM members m JOIN member_types t ON t.type_id = m.type_id LEFT JOIN n ON n.member_id = m.member_id
"""


@dataclass
class RenewalResult:
    """Renewed loans (`transaction_id, old_due_date, new_due_date`), the loan
    table with extended due dates, and the `Renew` rows to append."""

    renewed: DataFrame
    loans: DataFrame
    renew_rows: DataFrame


def renew_loans(db, requests: DataFrame, as_of=None, now=None) -> RenewalResult:
    """Extend each requested open loan's due date by one tier loan period
    (once per loan, however often requested) and log a `Renew` row dated
    `as_of` with no due or return date, so the fine views cannot fine the
    renewal itself. Requests for loans that are not open, or whose member
    has no known tier, are ignored."""
    from circulation.operators.mutations import assign_ids

    a = as_date(as_of)
    ts = as_timestamp(now if now is not None else as_of)
    req = requests.select("transaction_id").distinct()
    loans = db["loan_records"]
    targets = (
        open_loans(loans, "transaction_id", "member_id", "book_id", "staff_id", "due_date")
        .join(req, "transaction_id", "left_semi")
        .join(db["members"].select("member_id", "type_id"), "member_id")
        .join(_tiers(db, "loan_period_days"), "type_id")
        .withColumn("new_due_date", F.date_add(F.col("due_date"), F.col("loan_period_days")))
    )
    renewed = targets.select("transaction_id", F.col("due_date").alias("old_due_date"), "new_due_date")
    updated = (
        loans.join(renewed.select("transaction_id", "new_due_date"), "transaction_id", "left")
        .withColumn("due_date", F.when(is_open() & F.col("new_due_date").isNotNull(), F.col("new_due_date")).otherwise(F.col("due_date")))
        .select(*loans.columns)
    )
    new_rows = targets.select(
        F.col("transaction_id").alias("renewed_transaction_id"),
        "member_id",
        "book_id",
        "staff_id",
        F.lit("Renew").alias("transaction_type"),
        a.alias("transaction_date"),
        F.lit(None).cast("date").alias("due_date"),
        F.lit(None).cast("date").alias("return_date"),
        F.lit(0).cast("decimal(8,2)").alias("fine_amount"),
        F.lit(None).cast("string").alias("notes"),
        ts.alias("created_at"),
    )
    new_rows = assign_ids(loans, new_rows, "transaction_id", ["renewed_transaction_id"]).select(*loans.columns)
    return RenewalResult(renewed=renewed, loans=updated.unionByName(new_rows), renew_rows=new_rows)


def reservation_queue(db, as_of=None) -> DataFrame:
    """Queue position of each active, unexpired hold within its book, by
    priority number, then reservation date, then reservation id.

    Positions come from `with_positions`, so the most-held book is spread
    over balanced chunks instead of one window task."""
    a = as_date(as_of)
    holds = (
        db["reservations"]
        .where(ieq("status", "Active") & (F.col("expiry_date") >= a))
        .select("reservation_id", "book_id", "member_id", "priority_number", "reservation_date")
    )
    ranked = with_positions(holds, ["priority_number", "reservation_date", "reservation_id"], ["book_id"], "queue_position")
    return ranked.select("reservation_id", "book_id", "member_id", F.col("queue_position").cast("int"))


RESERVATION_QUEUE_SQL = """
SELECT reservation_id, book_id, member_id,
       CAST(row_number() OVER (PARTITION BY book_id ORDER BY priority_number, reservation_date, reservation_id)
            AS INTEGER) AS queue_position
FROM reservations WHERE lower(status) = 'active' AND expiry_date >= DATE '2024-03-01'
"""


def expire_reservations(db, as_of=None) -> DataFrame:
    """The reservations table with active holds past their expiry date marked
    `Expired`; every other status is kept as stored, null included."""
    a = as_date(as_of)
    r = db["reservations"]
    status = F.when(ieq("status", "Active") & (F.col("expiry_date") < a), F.lit("Expired")).otherwise(F.col("status"))
    return r.withColumn("status", status).select(*r.columns)


EXPIRE_RESERVATIONS_SQL = """
SELECT reservation_id,
       CASE WHEN lower(status) = 'active' AND expiry_date < DATE '2024-03-01' THEN 'Expired' ELSE status END AS status
FROM reservations
"""


def refresh_member_status(db, as_of=None) -> DataFrame:
    """The members table with active members whose membership ended before
    `as_of` marked `Expired`."""
    a = as_date(as_of)
    m = db["members"]
    status = F.when(ieq("status", "Active") & (F.col("membership_end_date") < a), F.lit("Expired")).otherwise(
        F.col("status")
    )
    return m.withColumn("status", status).select(*m.columns)


REFRESH_MEMBER_STATUS_SQL = """
SELECT member_id,
       CASE WHEN lower(status) = 'active' AND membership_end_date < DATE '2024-03-01' THEN 'Expired' ELSE status END
       AS status
FROM members
"""


def assessed_fine_rows(db) -> DataFrame:
    """`transaction_id, member_id, fine_amount` for each returned loan (a
    `Return` row with a return date) whose member and tier exist: days
    returned late times the tier's daily rate, 0.00 without a due date."""
    loans = unique_loans(
        db["loan_records"]
        .where(ieq("transaction_type", "Return") & F.col("return_date").isNotNull())
        .select("transaction_id", "member_id", "due_date", "return_date")
    )
    late = F.greatest(F.datediff(F.col("return_date"), F.col("due_date")), F.lit(0))
    fine = F.when(F.col("due_date").isNull(), F.lit(0)).otherwise(late * F.col("fine_per_day"))
    return (
        loans.join(db["members"].select("member_id", "type_id"), "member_id")
        .join(_tiers(db, "fine_per_day"), "type_id")
        .select("transaction_id", "member_id", fine.cast(FINE_TYPE).alias("fine_amount"))
    )


def assess_fines(db) -> DataFrame:
    """Fine for each returned loan; the stored fine amount is ignored."""
    return assessed_fine_rows(db).select("transaction_id", "fine_amount")


ASSESS_FINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM loan_records WHERE lower(transaction_type) = 'return' AND return_date IS NOT NULL)
SELECT l.transaction_id,
       CAST(CASE WHEN l.due_date IS NULL THEN 0
                 ELSE greatest(date_diff('day', l.due_date, l.return_date), 0) * t.fine_per_day END AS DECIMAL(16,2))
       AS fine_amount
FROM l JOIN members m ON m.member_id = l.member_id JOIN member_types t ON t.type_id = m.type_id
"""


def too_large(rows: DataFrame, key: str, amount: str) -> DataFrame:
    """The rows whose amount the stored money columns cannot hold, with a reason."""
    return rows.where(F.col(amount).isNotNull() & F.col(amount).try_cast("decimal(8,2)").isNull()).select(key, amount, F.lit("above 999999.99").alias("reason"))


def loans_with_assessed_fines(db, assessed: DataFrame | None = None) -> DataFrame:
    """The loan table with `fine_amount` set on returned loans (`assessed`
    may pass in already computed `assessed_fine_rows`). A fine that the column
    cannot hold is stored as null; `too_large` lists such fines."""
    loans = db["loan_records"]
    rows = assessed if assessed is not None else assessed_fine_rows(db)
    fines = rows.select("transaction_id", F.col("fine_amount").alias("assessed"))
    return (
        loans.join(fines, "transaction_id", "left")
        .withColumn(
            "fine_amount",
            F.when(F.col("assessed").isNotNull(), F.col("assessed").try_cast("decimal(8,2)")).otherwise(F.col("fine_amount")),
        )
        .select(*loans.columns)
    )


def _fine_sums(db, as_of, assessed_rows: DataFrame | None = None) -> DataFrame:
    rows = assessed_rows if assessed_rows is not None else assessed_fine_rows(db)
    assessed = rows.select("member_id", F.col("fine_amount").alias("amount"), F.lit(0).alias("kind"))
    accruing = fines_due_rows(db, as_of).select("member_id", F.col("fine_due").alias("amount"), F.lit(1).alias("kind"))
    return (
        assessed.unionByName(accruing)
        .groupBy("member_id")
        .agg(
            F.sum(F.when(F.col("kind") == 0, F.col("amount"))).alias("assessed"),
            F.sum(F.when(F.col("kind") == 1, F.col("amount"))).alias("accruing"),
        )
    )


def member_fine_totals(db, as_of=None, assessed: DataFrame | None = None) -> DataFrame:
    """Total fines per member: assessed fines on returned loans plus fines
    accruing on open loans; 0.00 when none. The stored total is ignored."""
    sums = _fine_sums(db, as_of, assessed)
    total = F.coalesce(F.col("assessed"), F.lit(0)) + F.coalesce(F.col("accruing"), F.lit(0))
    return (
        db["members"]
        .select("member_id")
        .join(sums, "member_id", "left")
        .select("member_id", total.cast("decimal(20,2)").alias("total_fines"))
    )


_FINE_ROWS_SQL = """
WITH l AS (SELECT DISTINCT * FROM loan_records),
     assessed AS (
       SELECT l.member_id, CASE WHEN l.due_date IS NULL THEN 0
              ELSE greatest(date_diff('day', l.due_date, l.return_date), 0) * t.fine_per_day END AS amount
       FROM l JOIN members m ON m.member_id = l.member_id JOIN member_types t ON t.type_id = m.type_id
       WHERE lower(l.transaction_type) = 'return' AND l.return_date IS NOT NULL),
     accruing AS (
       SELECT l.member_id, CASE WHEN l.due_date < DATE '2024-03-01'
              THEN date_diff('day', l.due_date, DATE '2024-03-01') ELSE 0 END * t.fine_per_day AS amount
       FROM l JOIN members m ON m.member_id = l.member_id JOIN member_types t ON t.type_id = m.type_id
              JOIN books b ON b.book_id = l.book_id
       WHERE lower(l.transaction_type) = 'borrow' AND l.return_date IS NULL),
     a AS (SELECT member_id, sum(amount) AS s FROM assessed GROUP BY member_id),
     c AS (SELECT member_id, sum(amount) AS s FROM accruing GROUP BY member_id)
"""

MEMBER_FINE_TOTALS_SQL = _FINE_ROWS_SQL + """
SELECT m.member_id, CAST(coalesce(a.s, 0) + coalesce(c.s, 0) AS DECIMAL(20,2)) AS total_fines
FROM members m LEFT JOIN a ON a.member_id = m.member_id LEFT JOIN c ON c.member_id = m.member_id
"""


def members_with_fine_totals(db, as_of=None, assessed: DataFrame | None = None, totals: DataFrame | None = None) -> DataFrame:
    """The members table with `total_fines` recomputed (`totals` may pass in
    `member_fine_totals`). A total that the column cannot hold is stored as
    null; `too_large` lists such totals."""
    m = db["members"]
    totals = (totals if totals is not None else member_fine_totals(db, as_of, assessed)).withColumnRenamed("total_fines", "_total")
    return m.join(totals, "member_id", "left").withColumn("total_fines", F.col("_total").try_cast("decimal(8,2)")).select(*m.columns)


def fines_and_fees_by_tier(db, as_of=None) -> DataFrame:
    """Per tier: members, membership fee income, assessed and accruing fines.
    Members of unknown tiers are left out; empty sums are 0.00."""
    per_member = db["members"].select("member_id", "type_id").join(_fine_sums(db, as_of), "member_id", "left")
    per_tier = per_member.groupBy("type_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("assessed").alias("assessed"),
        F.sum("accruing").alias("accruing"),
    )
    money = "decimal(28,2)"
    return (
        db["member_types"]
        .select("type_id", "type_name", "membership_fee")
        .join(per_tier, "type_id", "left")
        .select(
            "type_id",
            "type_name",
            F.coalesce(F.col("members"), F.lit(0)).cast("long").alias("members"),
            (F.coalesce(F.col("members"), F.lit(0)) * F.col("membership_fee")).cast(money).alias("membership_fees"),
            F.coalesce(F.col("assessed"), F.lit(0)).cast(money).alias("assessed_fines"),
            F.coalesce(F.col("accruing"), F.lit(0)).cast(money).alias("accruing_fines"),
        )
    )


FINES_AND_FEES_BY_TIER_SQL = _FINE_ROWS_SQL + """,
     per AS (SELECT m.type_id, count(*) AS members, sum(a.s) AS assessed, sum(c.s) AS accruing
             FROM members m LEFT JOIN a ON a.member_id = m.member_id LEFT JOIN c ON c.member_id = m.member_id
             GROUP BY m.type_id)
SELECT t.type_id, t.type_name, coalesce(per.members, 0) AS members,
       CAST(coalesce(per.members, 0) * t.membership_fee AS DECIMAL(28,2)) AS membership_fees,
       CAST(coalesce(per.assessed, 0) AS DECIMAL(28,2)) AS assessed_fines,
       CAST(coalesce(per.accruing, 0) AS DECIMAL(28,2)) AS accruing_fines
FROM member_types t LEFT JOIN per ON per.type_id = t.type_id
"""


def transaction_audit_trail(db) -> DataFrame:
    """Every loan row with the member, the book and the employee who handled it."""
    loans = unique_loans(
        db["loan_records"].select(
            "transaction_id", "member_id", "book_id", "staff_id", "transaction_type", "transaction_date", "due_date", "return_date"
        )
    )
    staff = small(db["staff"].select("staff_id", "employee_id", full_name().alias("staff_name")), "staff")
    return (
        loans.join(staff, "staff_id")
        .join(db["members"].select("member_id", "member_number"), "member_id")
        .join(db["books"].select("book_id", "title", "isbn"), "book_id")
        .select(
            "transaction_id",
            "transaction_type",
            "transaction_date",
            "due_date",
            "return_date",
            "member_number",
            "title",
            "isbn",
            "employee_id",
            "staff_name",
        )
    )


TRANSACTION_AUDIT_TRAIL_SQL = """
WITH l AS (SELECT DISTINCT * FROM loan_records)
SELECT l.transaction_id, l.transaction_type, l.transaction_date, l.due_date, l.return_date,
       m.member_number, b.title, b.isbn, s.employee_id, s.first_name || ' ' || s.last_name AS staff_name
FROM l JOIN members m ON m.member_id = l.member_id JOIN books b ON b.book_id = l.book_id
       JOIN staff s ON s.staff_id = l.staff_id
"""
