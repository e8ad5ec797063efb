"""Desk, kiosk and web requests: resolving their text keys and applying them.

Requests name the member, book and employee by member number, ISBN and
employee id as typed at the desk. Each text key is normalised the same way
on both sides (trimmed, case-folded, ISBN without hyphens and spaces) and
resolved through an index that keeps only keys naming exactly one row, so an
ambiguous key resolves to nothing instead of duplicating the request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulation.functions import stock
from circulation.functions.clock import as_timestamp
from circulation.functions.loans import as_date, is_open, unique_loans
from circulation.functions.ranking import with_positions
from circulation.operators.inventory import replay_summaries
from circulation.operators.mutations import assign_ids
from circulation.operators.policies import renew_loans
from circulation.runtime import shared_dir, small

ACTIONS = ("borrow", "return", "renew")
DEFAULT_LOAN_DAYS = 14


def member_key(c: Column) -> Column:
    return F.lower(F.trim(c))


def isbn_key(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, "[- ]", ""))


def employee_key(c: Column) -> Column:
    return F.lower(F.trim(c))


def _unique_index(df: DataFrame, key: Column, id_col: str, out: str) -> DataFrame:
    """`_key, out`: keys that name exactly one row."""
    return (
        df.select(key.alias("_key"), F.col(id_col))
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.min(id_col).alias(out), F.max(id_col).alias("_max"))
        .where(F.col(out) == F.col("_max"))
        .drop("_max")
    )


def resolve_desk_requests(db, requests: DataFrame | None = None) -> DataFrame:
    """`request_id, member_id, book_id, staff_id, action, valid` plus the
    request's `received_at` and `loan_days`, one row per request.

    Exact repeated requests count once. An id is null when its key is
    missing, unknown or ambiguous; the action is trimmed and lower-cased and
    kept only when it is borrow, return or renew."""
    req = (requests if requests is not None else db["desk_requests"]).dropDuplicates(["request_id"])
    members = _unique_index(db["members"], member_key(F.col("member_number")), "member_id", "member_id")
    books = _unique_index(db["books"], isbn_key(F.col("isbn")), "book_id", "book_id")
    staff = small(_unique_index(db["staff"], F.lower(F.col("employee_id")), "staff_id", "staff_id"), "staff")
    action = F.lower(F.trim(F.col("action")))
    r = req.select(
        "request_id",
        "received_at",
        "loan_days",
        member_key(F.col("member_number")).alias("_m"),
        isbn_key(F.col("isbn")).alias("_b"),
        employee_key(F.col("employee_id")).alias("_s"),
        F.when(action.isin(*ACTIONS), action).alias("action"),
    )
    out = (
        r.join(members.withColumnRenamed("_key", "_m"), "_m", "left")
        .join(books.withColumnRenamed("_key", "_b"), "_b", "left")
        .join(staff.withColumnRenamed("_key", "_s"), "_s", "left")
    )
    valid = (
        F.col("member_id").isNotNull()
        & F.col("book_id").isNotNull()
        & F.col("staff_id").isNotNull()
        & F.col("action").isNotNull()
    )
    return out.select(
        "request_id", "member_id", "book_id", "staff_id", "action", valid.alias("valid"), "received_at", "loan_days"
    )


RESOLVE_DESK_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM desk_requests),
     m AS (SELECT lower(trim(member_number)) AS k, min(member_id) AS id FROM members
           GROUP BY 1 HAVING count(DISTINCT member_id) = 1),
     b AS (SELECT lower(regexp_replace(isbn, '[- ]', '', 'g')) AS k, min(book_id) AS id FROM books
           GROUP BY 1 HAVING count(DISTINCT book_id) = 1),
     s AS (SELECT lower(employee_id) AS k, min(staff_id) AS id FROM staff
           GROUP BY 1 HAVING count(DISTINCT staff_id) = 1),
     x AS (SELECT r.request_id, m.id AS member_id, b.id AS book_id, s.id AS staff_id,
                  CASE WHEN lower(trim(r.action)) IN ('borrow', 'return', 'renew') THEN lower(trim(r.action)) END AS action
           FROM r LEFT JOIN m ON m.k = lower(trim(r.member_number))
                  LEFT JOIN b ON b.k = lower(regexp_replace(r.isbn, '[- ]', '', 'g'))
                  LEFT JOIN s ON s.k = lower(trim(r.employee_id)))
SELECT *, member_id IS NOT NULL AND book_id IS NOT NULL AND staff_id IS NOT NULL AND action IS NOT NULL AS valid FROM x
"""


@dataclass
class LoanBatch:
    """New loan rows (with the request they came from), the loan table with
    them appended, and the book table with stock lowered."""

    loans: DataFrame
    loan_table: DataFrame
    books: DataFrame


def new_loan_rows(requests: DataFrame, today, default_days: int = DEFAULT_LOAN_DAYS) -> DataFrame:
    t = as_date(today)
    days = F.coalesce(F.col("loan_days"), F.lit(default_days))
    return requests.select(
        "request_id",
        "member_id",
        "book_id",
        "staff_id",
        F.lit("Borrow").alias("transaction_type"),
        t.alias("transaction_date"),
        F.date_add(t, days).alias("due_date"),
    )


def as_loan_rows(rows: DataFrame, ts: Column) -> DataFrame:
    """New loans in the loan table's columns, with the declared defaults."""
    return rows.select(
        "transaction_id",
        "member_id",
        "book_id",
        "staff_id",
        "transaction_type",
        "transaction_date",
        "due_date",
        F.lit(None).cast("date").alias("return_date"),
        F.lit(0).cast("decimal(8,2)").alias("fine_amount"),
        F.lit(None).cast("string").alias("notes"),
        ts.alias("created_at"),
    )


def lower_stock(books: DataFrame, new_loans: DataFrame) -> DataFrame:
    """Books with one copy taken per new loan, stopping at zero."""
    n = new_loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        books.join(n, "book_id", "left")
        .withColumn(
            "available_copies",
            F.greatest(F.col("available_copies") - F.coalesce("_n", F.lit(0)), F.lit(0)).cast("int"),
        )
        .select(*books.columns)
    )


def process_loans(db, borrow_requests: DataFrame, today, now=None, default_days: int = DEFAULT_LOAN_DAYS) -> LoanBatch:
    """Record resolved borrow requests as loans dated `today` and due after
    `loan_days` (or `default_days`), keyed above the largest transaction id
    in request-id order; then lower each book's stock by its new loans,
    stopping at zero (a borrow at zero stock is still recorded)."""
    loans = db["loan_records"]
    rows = assign_ids(loans, new_loan_rows(borrow_requests, today, default_days), "transaction_id", ["request_id"])
    ts = as_timestamp(now if now is not None else today)
    return LoanBatch(loans=rows, loan_table=loans.unionByName(as_loan_rows(rows, ts)), books=lower_stock(db["books"], rows))


@dataclass
class DeskDay:
    """Per request: `request_id, action, outcome, reason, transaction_id`;
    plus the loan and book tables after the day."""

    outcomes: DataFrame
    loan_table: DataFrame
    books: DataFrame


def process_desk_requests(db, today, now=None, requests: DataFrame | None = None) -> DeskDay:
    """Apply a day's desk requests end to end.

    Borrows become new loans. The k-th return (in arrival order) of a member
    and book closes the k-th oldest loan of that member and book that was
    open when the day began, and the k-th renewal renews the k-th oldest one
    as `renew_loans` does (one tier period more, and a `Renew` row); requests
    with nothing to close or renew are rejected, as are requests with an
    unresolved member, book, employee or action. Stock then follows the day's
    borrows and returns in arrival order, clamped into `0..total` exactly
    like the change feed.
    """
    t = as_date(today)
    ts = as_timestamp(now if now is not None else today)
    # Every table the day changes derives from these rows.
    shared_dir(db["loan_records"].sparkSession)
    resolved = resolve_desk_requests(db, requests).checkpoint()
    order = [F.col("received_at").asc_nulls_last(), F.col("request_id")]
    valid = resolved.where("valid")

    batch = process_loans(db, valid.where(F.col("action") == "borrow"), today, now)
    loans = unique_loans(db["loan_records"])
    open_ = with_positions(
        loans.where(is_open()).select("transaction_id", "member_id", "book_id", "transaction_date", "due_date"),
        ["transaction_date", "transaction_id"],
        ["member_id", "book_id"],
        "k",
    )
    # Returns close a member's open loans of a book from the oldest on. A
    # renewal goes to the oldest one still open when it comes in: the one after
    # as many as were returned before it.
    desk = valid.where(F.col("action").isin("return", "renew")).select("request_id", "member_id", "book_id", "action", "received_at")
    desk = with_positions(with_positions(desk, order, ["member_id", "book_id"], "n"), order, ["member_id", "book_id", "action"], "k")
    desk = desk.withColumn("turn", F.col("n")).withColumn("k", F.when(F.col("action") == "renew", F.col("n") - F.col("k") + 1).otherwise(F.col("k")))
    reqs = desk.drop("n").join(open_.select("transaction_id", "member_id", "book_id", "k", "due_date"), ["member_id", "book_id", "k"], "left")
    matched = {act: reqs.where(F.col("action") == act).drop("action") for act in ("return", "renew")}
    # Only a loan's first renewal counts, and only members of a known tier have a period to renew for.
    tiers = db["members"].join(db["member_types"].select("type_id"), "type_id", "left_semi").select("member_id", F.lit(True).alias("tier"))
    earliest = matched["renew"].groupBy("transaction_id").agg(F.min("turn").alias("earliest"))
    renew = matched["renew"].join(earliest, "transaction_id", "left").join(tiers, "member_id", "left")
    refusal = F.when(F.col("transaction_id").isNull(), F.lit("no open loan")).when(F.col("tier").isNull(), F.lit("unknown tier")).when(F.col("turn") > F.col("earliest"), F.lit("already renewed"))
    renew = renew.withColumn("refusal", refusal)
    matched["renew"] = renew.withColumn("transaction_id", F.when(F.col("refusal").isNull(), F.col("transaction_id")))
    # Renewals follow the renewal policy: the due date moves by one tier
    # period and a Renew row is logged, keyed after the day's new loans.
    renewed = matched["renew"].where(F.col("transaction_id").isNotNull()).select("transaction_id")
    table = renew_loans(db.replace(loan_records=batch.loan_table), renewed, today, now).loans
    closing = matched["return"].where(F.col("transaction_id").isNotNull()).select("transaction_id", F.lit(True).alias("_close"))
    updated = (
        table.join(closing, "transaction_id", "left")
        .withColumn("transaction_type", F.when(F.col("_close"), F.lit("Return")).otherwise(F.col("transaction_type")))
        .withColumn("return_date", F.when(F.col("_close"), t).otherwise(F.col("return_date")))
        .select(*table.columns)
    )

    # The day's stock changes as a feed in arrival order: borrows take a
    # copy, matched returns give one back, both clamped into 0..total.
    events = (
        valid.where(F.col("action") == "borrow")
        .select("request_id", "book_id", "received_at", F.lit("insert").alias("op"), F.lit("Borrow").alias("transaction_type"))
        .unionByName(
            matched["return"]
            .where(F.col("transaction_id").isNotNull())
            .select("request_id", "book_id", "received_at", F.lit("update").alias("op"), F.lit("Return").alias("transaction_type"))
        )
        .withColumn("return_date", t)
    )
    events = with_positions(events, order, (), "seq")
    books = db["books"]
    summaries = replay_summaries(events.select("seq", "book_id", "op", "transaction_type", "return_date"), books.select("book_id", "total_copies"))
    new_books = (
        books.join(summaries, "book_id", "left")
        .withColumn(
            "available_copies",
            F.when(F.col("f").isNull(), F.col("available_copies")).otherwise(
                stock.apply(F.col("f"), stock.start_stock()).cast("int")
            ),
        )
        .withColumn("updated_at", F.when(F.col("f").isNotNull(), ts).otherwise(F.col("updated_at")))
        .select(*books.columns)
    )

    borrow_out = batch.loans.select("request_id", "transaction_id")
    ret = matched["return"].select("request_id", "transaction_id")
    ren = matched["renew"].select("request_id", "transaction_id", "refusal")
    done = borrow_out.unionByName(ret).unionByName(ren, allowMissingColumns=True)
    reason = (
        F.when(F.col("member_id").isNull(), F.lit("unknown member"))
        .when(F.col("book_id").isNull(), F.lit("unknown book"))
        .when(F.col("staff_id").isNull(), F.lit("unknown employee"))
        .when(F.col("action").isNull(), F.lit("unknown action"))
        .when(F.col("transaction_id").isNull(), F.coalesce("refusal", F.lit("no open loan")))
    )
    outcomes = resolved.join(done, "request_id", "left").select(
        "request_id",
        "action",
        F.when(reason.isNull(), F.lit("recorded")).otherwise(F.lit("rejected")).alias("outcome"),
        reason.alias("reason"),
        "transaction_id",
    )
    return DeskDay(outcomes=outcomes, loan_table=updated, books=new_books)
