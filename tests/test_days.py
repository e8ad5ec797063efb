"""Jobs on a stored library, for two days and for today."""

import pytest

from circulation.__main__ import main
from circulation.functions.clock import today
from circulation.plans import maintenance, policies, reports
from library import TABLES, day, rows


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("library"))
    for table, data in TABLES.items():
        rows(spark, table, *data).write.parquet(f"{folder}/{table}.parquet")
    return folder


def fines(df):
    return {r["transaction_id"]: str(r["fine_due"]) for r in df.collect()}


def test_fines_follow_the_day(spark, root):
    assert fines(reports.fines_due(spark, root, day("2024-02-25"))) == {501: "1.20", 502: "0.00", 504: "0.00"}
    assert fines(reports.fines_due(spark, root, day("2024-03-01"))) == {501: "3.20", 502: "0.30", 504: "0.00"}
    late = (today() - day("2024-02-22")).days
    assert fines(reports.fines_due(spark, root))[501] == f"{late * 0.4:.2f}"


def test_holds_expire_by_the_day(spark, root):
    def status(as_of):
        return {r["reservation_id"]: r["status"] for r in policies.expire_reservations(spark, root, as_of).collect()}

    assert status(day("2024-02-05")) == {1: "Active", 2: "Active"}
    assert status(day("2024-02-15")) == {1: "Expired", 2: "Active"}
    assert status(None) == {1: "Expired", 2: "Expired"}


def test_own_sql_over_a_table_and_a_view(spark, root):
    sql = """
    SELECT b.isbn, count(*) AS loans, sum(f.fine_due) AS fines
    FROM fines_due f JOIN loan_records l USING (transaction_id) JOIN books b ON b.book_id = l.book_id
    GROUP BY b.isbn ORDER BY b.isbn
    """
    got = [(r["isbn"], r["loans"], str(r["fines"])) for r in maintenance.query_views(spark, root, sql, day("2024-03-01")).collect()]
    assert got == [("B-10", 2, "3.50"), ("B-12", 1, "0.00")]


def test_the_command_line_refuses_a_day_for_a_job_without_one(root):
    with pytest.raises(SystemExit):
        main(["book_catalog", root, "--as-of", "2024-03-01"])
