import datetime as dt

import pytest

from circulation.operators import inventory as inv
from circulation.operators import mutations as mu
from circulation.operators import policies as po
from circulation.operators import reports as rp
from library import day, library, rows

NOW = dt.datetime(2024, 3, 1, 8)


@pytest.fixture(scope="module")
def db(spark):
    return library(spark)


def column(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize(
    "today,days,fines,late",
    [
        ("2024-02-25", {501: 3, 502: 0, 504: 26}, {501: "1.20", 502: "0.00", 504: "0.00"}, {2, 3}),
        ("2024-03-01", {501: 8, 502: 3, 504: 31}, {501: "3.20", 502: "0.30", 504: "0.00"}, {1, 2, 3}),
    ],
)
def test_overdue_loans_on_two_days(db, today, days, fines, late):
    assert column(rp.currently_borrowed_books(db, day(today)), "transaction_id", "days_overdue") == days
    assert {k: str(v) for k, v in column(rp.fines_due(db, day(today)), "transaction_id", "fine_due").items()} == fines
    assert {r["member_id"] for r in rp.members_with_overdue_books(db, day(today)).collect()} == late


def test_a_renewal_row_accrues_only_in_the_view_of_all_rows(db):
    fines = column(rp.fines_all_transactions(db, day("2024-03-01")), "transaction_id", "fine_due")
    assert str(fines[505]) == "4.00" and str(fines[503]) == "0.00"


def test_reports(db):
    authors = column(rp.book_catalog(db), "book_id", "authors")
    assert authors == {10: "Ada Quill, Bo Fern", 11: "Bo Fern", 12: "Ada Quill", 13: None}
    assert {r["book_id"] for r in rp.books_by_author(db, "ada quill").collect()} == {10, 12}
    assert [r["book_id"] for r in rp.available_books_by_category(db, "sea stories").collect()] == [10]
    assert column(rp.most_popular_books(db), "book_id", "borrow_count") == {10: 2, 12: 1}
    assert column(inv.apply_borrows(db), "book_id", "available_copies") == {10: 0, 11: 0, 12: 2, 13: 1}
    assert column(po.expire_reservations(db, day("2024-02-15")), "reservation_id", "status") == {1: "Expired", 2: "Active"}


def test_deletes_follow_the_references(spark, db):
    member = mu.delete_restrict(db, "members", spark.createDataFrame([(1,)], "member_id long"))
    assert not member.outcome.first()["deleted"]
    author = mu.delete_cascade(db, "authors", spark.createDataFrame([(101,)], "author_id long"))
    assert column(author.tables["book_authors"], "book_id", "author_id") == {10: 100, 12: 102}
    genre = mu.delete_set_null(db, "categories", spark.createDataFrame([(1,)], "category_id long"))
    assert column(genre.tables["books"], "book_id", "category_id") == {10: None, 11: None, 12: 2, 13: 3}


def test_links_are_deleted_and_inserted_by_both_keys(spark, db):
    links = mu.delete_rows(db, "book_authors", spark.createDataFrame([(10, 101)], "book_id long, author_id long"))
    assert {(r["book_id"], r["author_id"]) for r in links.tables["book_authors"].collect()} == {(10, 100), (11, 101), (12, 102)}
    new = spark.createDataFrame([(1, 10, 100), (2, 10, 102), (3, 10, 102)], "n int, book_id long, author_id long")
    kept = mu.insert_ignore(new, "book_authors", "n", db["book_authors"])
    assert [r["n"] for r in kept.collect()] == [2]
    assert mu.insert_ignore(new.limit(0), "book_authors", "n").count() == 0


def test_a_malformed_date_is_set_aside(spark, db):
    new = spark.createDataFrame([(1, 10, "2024-02-30"), (1, 10, "2024-02-28")], "member_id long, book_id long, reservation_date string")
    new = new.selectExpr("*", "date'2024-03-20' expiry_date", "1 priority_number")
    done = mu.insert_rows(db, "reservations", new, NOW)
    assert [r["reservation_date"] for r in done.accepted.collect()] == [day("2024-02-28")]
    assert "malformed:reservation_date" in done.rejected.first()["reasons"]


def test_updates_are_checked_against_other_rows(spark, db):
    changes = spark.createDataFrame([(1, 9, "new@example.org"), (2, 2, "KIT@example.org"), (3, 2, "school@example.org")], "member_id long, type_id long, email string")
    done = mu.update_rows(db, "members", changes, NOW)
    assert column(done.rejected, "member_id", "reasons") == {1: ["foreign_key:type_id"], 2: ["exists:email"]}
    assert column(done.table, "member_id", "type_id") == {1: 1, 2: 2, 3: 2}


def test_updates_keep_repeated_rows_as_they_are(spark, db):
    twice = db.replace(loan_records=db["loan_records"].unionByName(db["loan_records"]))
    done = mu.update_rows(twice, "loan_records", spark.createDataFrame([(501, "checked")], "transaction_id long, notes string"), NOW)
    assert done.table.count() == 10 and done.table.where("notes = 'checked'").count() == 2


def test_stock_never_leaves_its_bounds(spark, db):
    def replay(*events):
        feed = spark.createDataFrame([(i, 13, *e) for i, e in enumerate(events)], "seq long, book_id long, op string, transaction_type string, return_date date")
        return column(inv.replay_inventory(db.replace(stock_feed=feed)), "book_id", "available_copies")[13]

    borrow, back = ("insert", "Borrow", None), ("update", "Return", day("2024-02-01"))
    assert replay(borrow, borrow) == 0
    assert replay(borrow, borrow, back) == 1
    assert replay(back, borrow) == 0
    assert replay(borrow, ("insert", "Return", day("2024-02-01"))) == 0
    assert replay(borrow, ("delete", "Borrow", None)) == 0


def test_loans_that_break_rules_are_set_aside(spark, db):
    columns = "transaction_id member_id book_id staff_id transaction_type transaction_date due_date return_date"
    new = rows(spark, "loan_records", columns, [
        (601, 1, 13, 1, "borrow", "2024-03-01", "2024-03-01", None),
        (602, 1, 13, 1, "Borrow", "2024-03-01", "2024-02-01", None),
        (603, 9, 13, 1, "Lost", "2024-03-01", None, None),
    ])
    done = mu.insert_rows(db, "loan_records", new, NOW)
    assert column(done.accepted, "transaction_id", "transaction_type") == {601: "Borrow"}
    reasons = column(done.rejected, "transaction_id", "reasons")
    assert reasons[602] == ["check:chk_due_after_transaction"]
    assert set(reasons[603]) == {"enum:transaction_type", "foreign_key:member_id"}


def test_names_compare_without_case_and_accents(spark, db):
    new = spark.createDataFrame([(7, "MÁPS"), (8, "Maps ")], "category_id long, category_name string")
    done = mu.insert_rows(db, "categories", new, NOW)
    assert {r["category_id"] for r in done.accepted.collect()} == {8}


def test_new_books_take_the_declared_defaults(spark, db):
    new = spark.createDataFrame([(20, "B-20", "New", 4), (21, "9" * 21, "Long number", 1)], "book_id long, isbn string, title string, total_copies int")
    done = mu.add_books(db, new, NOW)
    assert [(r["book_id"], r["language"], r["available_copies"]) for r in done.accepted.collect()] == [(20, "English", 1)]
    assert done.rejected.first()["reasons"] == ["bound:isbn"]
