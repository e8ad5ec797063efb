"""Declared schema of the circulation database.

One `TableSpec` per table holds everything the jobs need to know about it:
column names and Spark types in declared order, required columns, length
limits, enumerated values, defaults for omitted columns, the primary key,
unique columns, foreign keys with their delete rule, and the row rules.
Checks, loads and mutations are written once, generically over these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampType()

# Largest value a free-text (TEXT) column may hold, in UTF-8 bytes.
TEXT_MAX_BYTES = 65535

# Defaults that are not constants: the statement's date or time.
TODAY = "today"
NOW = "now"


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    required: bool = False
    max_chars: int | None = None
    text: bool = False
    enum: tuple[str, ...] | None = None
    default: object = None
    has_default: bool = False


def col(name, dtype, required=False, max_chars=None, text=False, enum=None, **kw) -> Col:
    has_default = "default" in kw
    return Col(name, dtype, required, max_chars, text, enum, kw.get("default"), has_default)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    on_delete: str  # "RESTRICT", "CASCADE" or "SET NULL"


@dataclass(frozen=True)
class RowRule:
    name: str
    # Builds the condition that must not be false; null passes.
    condition: Callable[[], Column]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    rules: tuple[RowRule, ...] = ()
    generated_key: bool = True
    extra: dict = field(default_factory=dict)

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    def row_key(self) -> Column:
        """The primary key as text: the single key column, or `a:b` for a composite key."""
        if len(self.key) == 1:
            return F.col(self.key[0]).cast("string")
        parts = []
        for i, k in enumerate(self.key):
            if i:
                parts.append(F.lit(":"))
            parts.append(F.col(k).cast("string"))
        return F.concat(*parts)


def _dec(p, s):
    return T.DecimalType(p, s)


# Allowed values of the enumerated columns, in declared spelling.
AUTHOR_ROLES = ("Primary Author", "Co-Author", "Editor", "Translator")
MEMBER_STATUSES = ("Active", "Suspended", "Expired", "Cancelled")
STAFF_STATUSES = ("Active", "On Leave", "Terminated")
TRANSACTION_TYPES = ("Borrow", "Return", "Renew")
RESERVATION_STATUSES = ("Active", "Fulfilled", "Cancelled", "Expired")


CATEGORIES = TableSpec(
    "categories",
    (
        col("category_id", LONG),
        col("category_name", STR, required=True, max_chars=100),
        col("description", STR, text=True, default=None),
        col("created_at", TS, default=NOW),
    ),
    key=("category_id",),
    unique=("category_name",),
)

PUBLISHERS = TableSpec(
    "publishers",
    (
        col("publisher_id", LONG),
        col("publisher_name", STR, required=True, max_chars=150),
        col("address", STR, text=True, default=None),
        col("phone", STR, max_chars=20, default=None),
        col("email", STR, max_chars=100, default=None),
        col("website", STR, max_chars=100, default=None),
        col("established_year", INT, default=None),
        col("created_at", TS, default=NOW),
    ),
    key=("publisher_id",),
    extra={"year_columns": ("established_year",)},
)

AUTHORS = TableSpec(
    "authors",
    (
        col("author_id", LONG),
        col("first_name", STR, required=True, max_chars=50),
        col("last_name", STR, required=True, max_chars=50),
        col("birth_date", DATE, default=None),
        col("nationality", STR, max_chars=50, default=None),
        col("email", STR, max_chars=100, default=None),
        col("biography", STR, text=True, default=None),
        col("created_at", TS, default=NOW),
        col("updated_at", TS, default=NOW),
    ),
    key=("author_id",),
    unique=("email",),
)

BOOKS = TableSpec(
    "books",
    (
        col("book_id", LONG),
        col("isbn", STR, required=True, max_chars=20),
        col("title", STR, required=True, max_chars=255),
        col("publication_date", DATE, default=None),
        col("pages", INT, default=None),
        col("language", STR, max_chars=50, default="English"),
        col("edition", STR, max_chars=50, default=None),
        col("summary", STR, text=True, default=None),
        col("total_copies", INT, required=True, default=1),
        col("available_copies", INT, required=True, default=1),
        col("category_id", LONG, default=None),
        col("publisher_id", LONG, default=None),
        col("created_at", TS, default=NOW),
        col("updated_at", TS, default=NOW),
    ),
    key=("book_id",),
    unique=("isbn",),
    foreign_keys=(
        ForeignKey("category_id", "categories", "category_id", "SET NULL"),
        ForeignKey("publisher_id", "publishers", "publisher_id", "SET NULL"),
    ),
    rules=(
        RowRule("pages_positive", lambda: F.col("pages") > 0),
        RowRule("total_positive", lambda: F.col("total_copies") > 0),
        RowRule("available_nonnegative", lambda: F.col("available_copies") >= 0),
        RowRule("chk_available_copies", lambda: F.col("available_copies") <= F.col("total_copies")),
    ),
)

BOOK_AUTHORS = TableSpec(
    "book_authors",
    (
        col("book_id", LONG, required=True),
        col("author_id", LONG, required=True),
        col("author_role", STR, enum=AUTHOR_ROLES, default="Primary Author"),
        col("created_at", TS, default=NOW),
    ),
    key=("book_id", "author_id"),
    foreign_keys=(
        ForeignKey("book_id", "books", "book_id", "CASCADE"),
        ForeignKey("author_id", "authors", "author_id", "CASCADE"),
    ),
    generated_key=False,
)

MEMBER_TYPES = TableSpec(
    "member_types",
    (
        col("type_id", LONG),
        col("type_name", STR, required=True, max_chars=50),
        col("max_books_allowed", INT, required=True, default=3),
        col("loan_period_days", INT, required=True, default=14),
        col("fine_per_day", _dec(5, 2), required=True, default="0.50"),
        col("membership_fee", _dec(8, 2), required=True, default="0.00"),
        col("description", STR, text=True, default=None),
    ),
    key=("type_id",),
    unique=("type_name",),
)

MEMBERS = TableSpec(
    "members",
    (
        col("member_id", LONG),
        col("member_number", STR, required=True, max_chars=20),
        col("first_name", STR, required=True, max_chars=50),
        col("last_name", STR, required=True, max_chars=50),
        col("email", STR, required=True, max_chars=100),
        col("phone", STR, max_chars=20, default=None),
        col("address", STR, text=True, default=None),
        col("date_of_birth", DATE, required=True),
        col("membership_start_date", DATE, required=True, default=TODAY),
        col("membership_end_date", DATE, default=None),
        col("type_id", LONG, required=True),
        col("status", STR, enum=MEMBER_STATUSES, default="Active"),
        col("total_fines", _dec(8, 2), default="0.00"),
        col("created_at", TS, default=NOW),
        col("updated_at", TS, default=NOW),
    ),
    key=("member_id",),
    unique=("member_number", "email"),
    foreign_keys=(ForeignKey("type_id", "member_types", "type_id", "RESTRICT"),),
    rules=(
        RowRule(
            "chk_membership_dates",
            lambda: F.col("membership_end_date").isNull()
            | (F.col("membership_end_date") > F.col("membership_start_date")),
        ),
        RowRule("chk_birth_date", lambda: F.col("date_of_birth") <= F.col("membership_start_date")),
    ),
)

STAFF = TableSpec(
    "staff",
    (
        col("staff_id", LONG),
        col("employee_id", STR, required=True, max_chars=20),
        col("first_name", STR, required=True, max_chars=50),
        col("last_name", STR, required=True, max_chars=50),
        col("email", STR, required=True, max_chars=100),
        col("phone", STR, max_chars=20, default=None),
        col("position", STR, required=True, max_chars=100),
        col("hire_date", DATE, required=True, default=TODAY),
        col("salary", _dec(10, 2), default=None),
        col("status", STR, enum=STAFF_STATUSES, default="Active"),
        col("created_at", TS, default=NOW),
        col("updated_at", TS, default=NOW),
    ),
    key=("staff_id",),
    unique=("employee_id", "email"),
)

LOAN_RECORDS = TableSpec(
    "loan_records",
    (
        col("transaction_id", LONG),
        col("member_id", LONG, required=True),
        col("book_id", LONG, required=True),
        col("staff_id", LONG, required=True),
        col("transaction_type", STR, required=True, enum=TRANSACTION_TYPES),
        col("transaction_date", DATE, required=True, default=TODAY),
        col("due_date", DATE, default=None),
        col("return_date", DATE, default=None),
        col("fine_amount", _dec(8, 2), default="0.00"),
        col("notes", STR, text=True, default=None),
        col("created_at", TS, default=NOW),
    ),
    key=("transaction_id",),
    foreign_keys=(
        ForeignKey("member_id", "members", "member_id", "RESTRICT"),
        ForeignKey("book_id", "books", "book_id", "RESTRICT"),
        ForeignKey("staff_id", "staff", "staff_id", "RESTRICT"),
    ),
    rules=(
        RowRule(
            "chk_return_after_borrow",
            lambda: F.col("return_date").isNull() | (F.col("return_date") >= F.col("transaction_date")),
        ),
        RowRule(
            "chk_due_after_transaction",
            lambda: F.col("due_date").isNull() | (F.col("due_date") >= F.col("transaction_date")),
        ),
    ),
)

RESERVATIONS = TableSpec(
    "reservations",
    (
        col("reservation_id", LONG),
        col("member_id", LONG, required=True),
        col("book_id", LONG, required=True),
        col("reservation_date", DATE, required=True, default=TODAY),
        col("expiry_date", DATE, required=True),
        col("status", STR, enum=RESERVATION_STATUSES, default="Active"),
        col("priority_number", INT, required=True),
        col("created_at", TS, default=NOW),
        col("updated_at", TS, default=NOW),
    ),
    key=("reservation_id",),
    foreign_keys=(
        ForeignKey("member_id", "members", "member_id", "CASCADE"),
        ForeignKey("book_id", "books", "book_id", "CASCADE"),
    ),
    rules=(
        RowRule(
            "chk_expiry_after_reservation",
            lambda: F.col("expiry_date") > F.col("reservation_date"),
        ),
    ),
)

# Change log of loan_records: one row per insert, update or delete with the
# row's values after the change. `seq` orders the changes.
STOCK_FEED = TableSpec(
    "stock_feed",
    (
        col("seq", LONG),
        col("event_time", TS),
        col("op", STR),
        col("transaction_id", LONG),
        col("book_id", LONG),
        col("transaction_type", STR),
        col("return_date", DATE),
    ),
    key=("seq",),
    generated_key=False,
)

# Raw requests from desks, kiosks and the web, naming member, book and
# employee by their text keys.
DESK_REQUESTS = TableSpec(
    "desk_requests",
    (
        col("request_id", LONG),
        col("received_at", TS),
        col("member_number", STR),
        col("isbn", STR),
        col("employee_id", STR),
        col("action", STR),
        col("loan_days", INT),
        col("channel", STR),
        col("notes", STR),
    ),
    key=("request_id",),
    generated_key=False,
)

# Loans that another system exported as text, in batches.
LOAN_EXPORT = TableSpec(
    "loan_export",
    (
        col("line_id", LONG),
        col("batch_id", LONG),
        col("member_id", LONG),
        col("book_id", LONG),
        col("staff_id", LONG),
        *(col(c, STR) for c in ("transaction_type", "transaction_date", "due_date", "return_date", "fine_amount", "notes")),
    ),
    key=("line_id",),
    generated_key=False,
)

# Requested updates of members; a null field is not part of the change.
MEMBER_CHANGES = TableSpec(
    "member_changes",
    (
        col("change_id", LONG),
        col("member_id", LONG),
        col("email", STR),
        col("type_id", LONG),
        col("status", STR),
        col("membership_end_date", DATE),
    ),
    key=("change_id",),
    generated_key=False,
)

# The ten tables of the relational schema, parents before children.
SCHEMA_TABLES: tuple[TableSpec, ...] = (
    CATEGORIES,
    PUBLISHERS,
    AUTHORS,
    MEMBER_TYPES,
    STAFF,
    BOOKS,
    MEMBERS,
    BOOK_AUTHORS,
    LOAN_RECORDS,
    RESERVATIONS,
)

ALL_TABLES: tuple[TableSpec, ...] = SCHEMA_TABLES + (STOCK_FEED, DESK_REQUESTS, LOAN_EXPORT, MEMBER_CHANGES)

SPECS: dict[str, TableSpec] = {t.name: t for t in ALL_TABLES}

# Lookup tables whose size does not grow with the circulation volume
# (genres, publishers, membership tiers, employees). Only these are
# broadcast by hint; every other join is left to the optimizer's measured
# sizes.
BOUNDED_TABLES = frozenset({"categories", "publishers", "member_types", "staff"})


def spec(name: str) -> TableSpec:
    return SPECS[name]


def foreign_keys() -> list[tuple[TableSpec, ForeignKey]]:
    return [(t, fk) for t in SCHEMA_TABLES for fk in t.foreign_keys]
