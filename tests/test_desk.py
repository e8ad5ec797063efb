import datetime as dt

from circulation.operators import desk
from circulation.sources.tables import Db

TODAY = dt.date(2024, 3, 1)
T = dt.datetime


def _db(spark):
    d = dt.date
    # Made-up catalog, members, staff and loans for the test.
    books = spark.createDataFrame(
        [(1, "978-0-1", 2, 0, None), (2, "9780002", 1, 1, None)],
        "book_id long, isbn string, total_copies int, available_copies int, updated_at timestamp",
    )
    members = spark.createDataFrame(
        [(1, "M001", 1), (2, "M002", 1), (3, "m002", 1)], "member_id long, member_number string, type_id long"
    )
    staff = spark.createDataFrame([(7, "E7")], "staff_id long, employee_id string")
    tiers = spark.createDataFrame([(1, 14)], "type_id long, loan_period_days int")
    loans = spark.createDataFrame(
        [
            (100, 1, 1, 7, "Borrow", d(2024, 1, 1), d(2024, 1, 15), None),
            (101, 1, 1, 7, "Borrow", d(2024, 2, 1), d(2024, 2, 15), None),
            (102, 1, 2, 7, "Return", d(2024, 1, 1), d(2024, 1, 15), d(2024, 1, 10)),
        ],
        "transaction_id long, member_id long, book_id long, staff_id long, transaction_type string, "
        "transaction_date date, due_date date, return_date date",
    ).selectExpr("*", "CAST(0 AS DECIMAL(8,2)) AS fine_amount", "CAST(NULL AS STRING) AS notes", "CAST(NULL AS TIMESTAMP) AS created_at")
    requests = spark.createDataFrame(
        [
            (1, T(2024, 3, 1, 9), " m001 ", "97-80-1", "e7", "return", None),
            (2, T(2024, 3, 1, 10), "M001", "978 0 1", "E7", " RENEW", None),
            (3, T(2024, 3, 1, 11), "M001", "9780002", "E7", "borrow", 7),
            (4, T(2024, 3, 1, 12), "M001", "9780002", "E7", "borrow", None),
            (5, T(2024, 3, 1, 13), "M002", "9780002", "E7", "borrow", None),  # ambiguous member number
            (6, T(2024, 3, 1, 14), "M001", "9780002", "E7", "lost", None),
            (7, T(2024, 3, 1, 15), "M001", "9780002", "E7", "return", None),  # no open loan of book 2
            (3, T(2024, 3, 1, 11), "M001", "9780002", "E7", "borrow", 7),  # repeated request
        ],
        "request_id long, received_at timestamp, member_number string, isbn string, employee_id string, action string, loan_days int",
    )
    return Db(
        spark,
        None,
        {"books": books, "members": members, "staff": staff, "member_types": tiers, "loan_records": loans, "desk_requests": requests},
    )


def test_resolve_normalises_keys_and_drops_ambiguous_ones(spark):
    got = {r["request_id"]: r for r in desk.resolve_desk_requests(_db(spark)).collect()}
    assert len(got) == 7
    assert (got[1]["member_id"], got[1]["book_id"], got[1]["staff_id"], got[1]["action"]) == (1, 1, 7, "return")
    assert got[2]["action"] == "renew" and got[2]["book_id"] == 1
    assert got[5]["member_id"] is None and not got[5]["valid"]
    assert got[6]["action"] is None and not got[6]["valid"]


def test_a_day_of_requests(spark):
    day = desk.process_desk_requests(_db(spark), TODAY)
    out = {r["request_id"]: r for r in day.outcomes.collect()}
    assert out[1]["outcome"] == "recorded" and out[1]["transaction_id"] == 100  # oldest open loan closes first
    assert out[2]["outcome"] == "recorded" and out[2]["transaction_id"] == 101  # 100 is back by then
    assert out[3]["transaction_id"] == 103 and out[4]["transaction_id"] == 104
    assert out[5]["reason"] == "unknown member" and out[6]["reason"] == "unknown action"
    assert out[7]["reason"] == "no open loan"
    loans = {r["transaction_id"]: r for r in day.loan_table.collect()}
    assert loans[100]["transaction_type"] == "Return" and loans[100]["return_date"] == TODAY
    assert loans[100]["due_date"] == dt.date(2024, 1, 15) and loans[101]["due_date"] == dt.date(2024, 2, 29)
    assert loans[103]["due_date"] == dt.date(2024, 3, 8) and loans[104]["due_date"] == dt.date(2024, 3, 15)
    renew_rows = [r for r in loans.values() if r["transaction_type"] == "Renew"]
    assert [(r["transaction_id"], r["transaction_date"], r["due_date"]) for r in renew_rows] == [(105, TODAY, None)]
    stock = {r["book_id"]: r["available_copies"] for r in day.books.collect()}
    # Book 1: 0 copies, one return -> 1. Book 2: 1 copy, two borrows -> 0 (the second is recorded anyway).
    assert stock == {1: 1, 2: 0}
