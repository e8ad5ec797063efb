import datetime as dt

from pyspark.sql import functions as F

from circulation.operators import mutations as mu
from circulation.sources.tables import Db

NOW = dt.datetime(2024, 3, 1, 9, 30)

MEMBER_COLS = (
    "member_id long, member_number string, first_name string, last_name string, email string, phone string, "
    "address string, date_of_birth date, membership_start_date date, membership_end_date date, type_id long, "
    "status string, total_fines decimal(8,2), created_at timestamp, updated_at timestamp"
)


def _db(spark):
    d = dt.date
    # Made-up members and tiers for the test.
    members = spark.createDataFrame(
        [
            (1, "M1", "Ann", "Lee", "ann@x.org", None, None, d(1990, 1, 1), d(2020, 1, 1), None, 1, "Active", None, None, None),
            (2, "M2", "Bo", "Kim", "bo@x.org", None, None, d(1991, 1, 1), d(2020, 1, 1), None, 1, "ACTIVE", None, None, None),
            (3, "M3", "Cy", "Ng", "cy@x.org", None, None, d(2021, 1, 1), d(2020, 1, 1), None, 1, None, None, None, None),
            (4, "M4", "Di", "Oh", "di@x.org", None, None, d(1992, 1, 1), d(2020, 1, 1), None, 2, "Cancelled", None, None, None),
        ],
        MEMBER_COLS,
    )
    tiers = spark.createDataFrame([(1, "Standard", 3, 14)], "type_id long, type_name string, max_books_allowed int, loan_period_days int")
    loans = spark.createDataFrame([(10, 4, 1, 1)], "transaction_id long, member_id long, book_id long, staff_id long")
    holds = spark.createDataFrame([(5, 4, 1), (6, 1, 1)], "reservation_id long, member_id long, book_id long")
    return Db(spark, None, {"members": members, "member_types": tiers, "loan_records": loans, "reservations": holds})


def test_apply_defaults_fills_omitted_columns_only(spark):
    rows = spark.createDataFrame([(1, 2, 3, "Borrow", None)], "member_id long, book_id long, staff_id long, transaction_type string, notes string")
    out = mu.apply_defaults(rows, "loan_records", NOW).first()
    assert out["transaction_date"] == dt.date(2024, 3, 1)
    assert out["created_at"] == NOW
    assert str(out["fine_amount"]) == "0.00"
    assert out["due_date"] is None and out["transaction_id"] is None
    assert out["notes"] is None  # explicit null kept, not defaulted


def test_register_members_rejects_collisions_unknown_tier_and_dates(spark):
    db = _db(spark)
    d = dt.date
    rows = spark.createDataFrame(
        [
            (11, "N1", "E", "F", "e@x.org", d(1990, 1, 1), None, 1),
            (12, "n1", "G", "H", "g@x.org", d(1990, 1, 1), None, 1),  # number collides ignoring case
            (13, "N3", "I", "J", "i@x.org", d(1990, 1, 1), None, 9),  # unknown tier
            (14, "N4", "K", "L", "k@x.org", d(2025, 1, 1), None, 1),  # born after the start date
            (15, "N5", "M", "N", "m@x.org", d(1990, 1, 1), d(2024, 3, 1), 1),  # ends on the start date
            (16, "N6", "O", "P", "o@x.org", d(1990, 1, 1), None, 1),
        ],
        "member_id long, member_number string, first_name string, last_name string, email string, date_of_birth date, "
        "membership_end_date date, type_id long",
    )
    empty = db.replace(members=db["members"].limit(0))
    res = mu.register_members(empty, rows, NOW)
    acc = {r["member_id"]: r for r in res.accepted.collect()}
    assert set(acc) == {16}
    assert acc[16]["status"] == "Active" and acc[16]["membership_start_date"] == dt.date(2024, 3, 1)
    reasons = {r["member_id"]: set(r["reasons"]) for r in res.rejected.collect()}
    assert "duplicate:member_number" in reasons[11] and "duplicate:member_number" in reasons[12]
    assert "foreign_key:type_id" in reasons[13]
    assert "check:chk_birth_date" in reasons[14]
    assert "check:chk_membership_dates" in reasons[15]


def test_assign_ids_are_dense_above_the_maximum(spark):
    existing = spark.createDataFrame([(5,), (900,)], "transaction_id long")
    rows = spark.createDataFrame([(r,) for r in (30, 10, 20)], "request_id long")
    got = {r["request_id"]: r["transaction_id"] for r in mu.assign_ids(existing, rows, "transaction_id", ["request_id"]).collect()}
    assert got == {10: 901, 20: 902, 30: 903}
    empty = existing.limit(0)
    got = {r["request_id"]: r["transaction_id"] for r in mu.assign_ids(empty, rows, "transaction_id", ["request_id"]).collect()}
    assert got == {10: 1, 20: 2, 30: 3}


def test_insert_ignore_skipped_rows_do_not_block(spark):
    # Row 2 collides with 1 on the number and is skipped; row 3 shares only
    # row 2's email, so it is kept.
    rows = spark.createDataFrame(
        [(1, "A", "a@x"), (2, "a", "b@x"), (3, "C", "B@X"), (4, "D", "á@x")],
        "member_id long, member_number string, email string",
    )
    got = sorted(r["member_id"] for r in mu.insert_ignore(rows, "members", "member_id").collect())
    assert got == [1, 3]


def test_update_moves_updated_at_only_on_change(spark):
    db = _db(spark)
    changes = db["members"].where(F.col("status").isNull() | (F.lower("status") == "active")).select(
        "member_id", F.lit("Active").alias("status")
    )
    res = mu.update_rows(db, "members", changes, NOW)
    got = {r["member_id"]: (r["status"], r["updated_at"]) for r in res.table.collect()}
    assert got[1] == ("Active", None)
    assert got[2] == ("Active", NOW)
    assert got[3] == ("Active", NOW)  # the row already broke a date rule; the change adds no violation
    assert got[4] == ("Cancelled", None)
    bad = spark.createDataFrame([(1, "Gone")], "member_id long, status string")
    res = mu.update_rows(db, "members", bad, NOW)
    assert {r["member_id"]: r["status"] for r in res.table.collect()}[1] == "Active"
    assert [r["member_id"] for r in res.rejected.collect()] == [1]


def test_delete_restrict_refuses_referenced_members_and_cascades_holds(spark):
    db = _db(spark)
    keys = spark.createDataFrame([(4,), (3,)], "member_id long")
    res = mu.delete_rows(db, "members", keys)
    assert {r["member_id"]: r["deleted"] for r in res.outcome.collect()} == {4: False, 3: True}
    assert sorted(r["member_id"] for r in res.tables["members"].collect()) == [1, 2, 4]
    assert sorted(r["reservation_id"] for r in res.tables["reservations"].collect()) == [5, 6]


def test_insert_assigns_keys_when_omitted(spark):
    db = _db(spark)
    # Made-up holds without ids; two share a member, so ties are broken by the other columns.
    rows = spark.createDataFrame(
        [(1, 1, dt.date(2024, 3, 1), dt.date(2024, 3, 9), 2), (1, 1, dt.date(2024, 3, 1), dt.date(2024, 3, 8), 1)],
        "member_id long, book_id long, reservation_date date, expiry_date date, priority_number int",
    )
    books = spark.createDataFrame([(1,)], "book_id long")
    from circulation.schema import spec

    held = spark.createDataFrame(
        [(5, 4, 1, dt.date(2024, 2, 1), dt.date(2024, 2, 9), "Active", 1, None, None), (6, 1, 1, dt.date(2024, 2, 1), dt.date(2024, 2, 9), "Active", 2, None, None)],
        spec("reservations").struct,
    )
    res = mu.insert_rows(db.replace(books=books, reservations=held), "reservations", rows, NOW, order_by=["member_id"])
    got = sorted((r["reservation_id"], r["priority_number"], r["status"]) for r in res.accepted.collect())
    assert got == [(7, 1, "Active"), (8, 2, "Active")]
