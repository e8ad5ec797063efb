import pytest

from circulation.operators import reports as r
from circulation.sources import load_db
from oracle import assert_same, on_snapshot_day

CASES = [
    ("currently_borrowed_books", r.currently_borrowed_books, r.CURRENTLY_BORROWED_BOOKS_SQL),
    ("borrowed_books_signed", r.borrowed_books_signed, r.BORROWED_BOOKS_SIGNED_SQL),
    ("fines_due", r.fines_due, r.FINES_DUE_SQL),
    ("fines_all_transactions", r.fines_all_transactions, r.FINES_ALL_TRANSACTIONS_SQL),
    ("book_catalog", r.book_catalog, r.BOOK_CATALOG_SQL),
    ("book_catalog_brief", r.book_catalog_brief, r.BOOK_CATALOG_BRIEF_SQL),
    ("available_books_by_category", lambda db: r.available_books_by_category(db, "crime fiction"), r.AVAILABLE_BOOKS_BY_CATEGORY_SQL),
    ("most_popular_books", r.most_popular_books, r.MOST_POPULAR_BOOKS_SQL),
    ("members_with_overdue_books", r.members_with_overdue_books, r.MEMBERS_WITH_OVERDUE_BOOKS_SQL),
    ("table_counts", r.table_counts, r.TABLE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_matches_sql(spark, request, scale, name, build, sql):
    root = request.getfixturevalue(scale)
    assert_same(on_snapshot_day(build)(load_db(spark, root)), root, sql)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_history_is_newest_first(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(r.member_borrowing_history(load_db(spark, root)), root, r.MEMBER_BORROWING_HISTORY_SQL, ordered=True)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_books_by_author_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    db = load_db(spark, root)
    name = db["authors"].where("author_id = 1").selectExpr("concat(first_name, ' ', last_name)").first()[0]
    assert_same(r.books_by_author(db, name), root, r.BOOKS_BY_AUTHOR_SQL)
