"""A branch library made up for the tests. Each row is there for a case: a book
with two authors, one with none, namesakes, a tier that pays no fines, and a
loan in each state (open, returned late, renewed)."""

import datetime as dt

from circulation.schema import spec
from circulation.sources.tables import Db

TABLES = {
    "categories": ("category_id category_name", [(1, "Sea Stories"), (2, "Maps"), (3, "Gardening")]),
    "publishers": ("publisher_id publisher_name", [(1, "Quay Books"), (2, "Hillside")]),
    "member_types": (
        "type_id type_name max_books_allowed loan_period_days fine_per_day membership_fee",
        [(1, "Child", 3, 7, "0.10", "0.00"), (2, "Reader", 5, 21, "0.40", "12.00"), (3, "Partner", 40, 60, "0.00", "90.00")],
    ),
    "authors": ("author_id first_name last_name", [(100, "Ada", "Quill"), (101, "Bo", "Fern"), (102, "Ada", "Quill")]),
    "books": (
        "book_id isbn title total_copies available_copies category_id publisher_id",
        [(10, "B-10", "Harbour Lights", 2, 2, 1, 1), (11, "B-11", "Tide Tables", 1, 0, 1, 1), (12, "B-12", "Old Roads", 3, 3, 2, 2), (13, "B-13", "Seed Beds", 1, 1, 3, None)],
    ),
    "book_authors": ("book_id author_id author_role", [(10, 100, "Primary Author"), (10, 101, "Co-Author"), (11, 101, "Primary Author"), (12, 102, "Editor")]),
    "members": (
        "member_id member_number first_name last_name email date_of_birth membership_start_date type_id status",
        [
            (1, "C-1", "Kit", "Moss", "kit@example.org", "2014-05-01", "2023-01-01", 1, "Active"),
            (2, "R-2", "Lou", "Reed", "lou@example.org", "1980-05-01", "2022-01-01", 2, "Active"),
            (3, "P-3", "Town", "School", "school@example.org", "1990-01-01", "2021-01-01", 3, "Active"),
        ],
    ),
    "staff": ("staff_id employee_id first_name last_name email position hire_date", [(1, "E1", "Max", "Hale", "max@example.org", "Clerk", "2020-01-01")]),
    "loan_records": (
        "transaction_id member_id book_id staff_id transaction_type transaction_date due_date return_date",
        [
            (501, 2, 10, 1, "Borrow", "2024-02-01", "2024-02-22", None),
            (502, 1, 10, 1, "Borrow", "2024-02-20", "2024-02-27", None),
            (503, 2, 11, 1, "Return", "2024-01-10", "2024-01-31", "2024-02-05"),
            (504, 3, 12, 1, "Borrow", "2023-12-01", "2024-01-30", None),
            (505, 2, 12, 1, "Renew", "2024-02-10", "2024-02-20", None),
        ],
    ),
    "reservations": ("reservation_id member_id book_id reservation_date expiry_date status priority_number", [(1, 1, 11, "2024-02-01", "2024-02-10", "Active", 1), (2, 3, 13, "2024-02-20", "2024-03-05", "Active", 1)]),
}


def rows(spark, table, columns, values):
    """Rows of a table, text being read as the column's type and other columns left null."""
    s = spec(table)
    names = columns.split()
    text = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in values], ", ".join(f"{n} string" for n in names))
    return text.selectExpr(*(f"cast({c.name if c.name in names else 'null'} as {c.dtype.simpleString()}) {c.name}" for c in s.columns))


def library(spark) -> Db:
    return Db(spark, None, {t: rows(spark, t, *data) for t, data in TABLES.items()})


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
