"""Bulk integrity checks over whole tables.

Each check returns violations as `table_name, rule, row_key`, one row per
distinct triple, where `row_key` is the row's primary key as text. Only a
definite false breaks a rule: comparisons with null pass, a null foreign key
is valid, and nulls never collide on a unique column.

Row-local rules (required columns, row rules, enumerations, size bounds) are
evaluated in one pass per table: every rule becomes a `when(broken, name)`
entry of an array that is compacted and exploded, so a table is scanned once
however many rules it has. Keyed rules pre-aggregate before they shuffle:
duplicate keys are found with a partial count per key, unique collisions with
a min/max of the key per folded value, and orphans by first reducing each
reference column to its distinct values, anti-joining those to the parent
keys, and joining the (usually tiny) orphan sets back to the child rows in
one pass. A key that holds a third of the rows therefore never lands in one
task whole.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulation.functions.text import folded
from circulation.schema import SCHEMA_TABLES, TEXT_MAX_BYTES, TableSpec, spec

VIOLATION_COLUMNS = ("table_name", "rule", "row_key")

SCHEMA_TABLE_NAMES = tuple(t.name for t in SCHEMA_TABLES)


def _tables(tables: Iterable[str] | None) -> list[TableSpec]:
    return [spec(t) for t in (tables or SCHEMA_TABLE_NAMES)]


def _union(parts: list[DataFrame]) -> DataFrame | None:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def _empty(db) -> DataFrame:
    spark = next(iter(db.values())).sparkSession if not hasattr(db, "spark") else db.spark
    return spark.createDataFrame([], "table_name string, rule string, row_key string")


# Row-local rules ---------------------------------------------------------


def _not_null_rules(s: TableSpec) -> list[Column]:
    return [F.when(F.col(c.name).isNull(), F.lit(f"not_null:{c.name}")) for c in s.columns if c.required]


def _row_rules(s: TableSpec) -> list[Column]:
    return [F.when(~r.condition(), F.lit(f"check:{r.name}")) for r in s.rules]


def _enum_rules(s: TableSpec) -> list[Column]:
    out = []
    for c in s.columns:
        if c.enum:
            allowed = None
            for v in c.enum:
                eq = folded(F.col(c.name)) == folded(F.lit(v))
                allowed = eq if allowed is None else (allowed | eq)
            out.append(F.when(~allowed, F.lit(f"enum:{c.name}")))
    return out


def _bound_rules(s: TableSpec) -> list[Column]:
    out = []
    for c in s.columns:
        if c.max_chars:
            out.append(F.when(F.char_length(c.name) > c.max_chars, F.lit(f"bound:{c.name}")))
        if c.text:
            out.append(F.when(F.octet_length(c.name) > TEXT_MAX_BYTES, F.lit(f"bound:{c.name}")))
    for y in s.extra.get("year_columns", ()):
        ok = (F.col(y) == 0) | F.col(y).between(1901, 2155)
        out.append(F.when(~ok, F.lit(f"bound:{y}")))
    return out


ROW_LOCAL = {
    "not_null": _not_null_rules,
    "check": _row_rules,
    "enum": _enum_rules,
    "bound": _bound_rules,
}


def row_local_violations(db, kinds: Iterable[str], tables: Iterable[str] | None = None) -> DataFrame:
    """Violations of the row-local rule kinds, one scan per table."""
    parts = []
    for s in _tables(tables):
        rules = [r for k in kinds for r in ROW_LOCAL[k](s)]
        if not rules:
            continue
        parts.append(
            db[s.name].select(
                F.lit(s.name).alias("table_name"),
                F.explode(F.array_compact(F.array(*rules))).alias("rule"),
                s.row_key().alias("row_key"),
            )
        )
    out = _union(parts)
    return (out if out is not None else _empty(db)).distinct()


def check_not_null(db, tables=None) -> DataFrame:
    """Nulls in required columns (an empty string is not null)."""
    return row_local_violations(db, ["not_null"], tables)


def check_row_rules(db, tables=None) -> DataFrame:
    """Rows for which a row rule is definitely false."""
    return row_local_violations(db, ["check"], tables)


def check_enum_domains(db, tables=None) -> DataFrame:
    """Non-null values outside an enumerated column's allowed set, compared
    ignoring case and accents (surrounding spaces make a value invalid)."""
    return row_local_violations(db, ["enum"], tables)


def check_type_bounds(db, tables=None) -> DataFrame:
    """Strings over their declared length, free text over 65,535 UTF-8 bytes,
    and years outside 0 or 1901..2155."""
    return row_local_violations(db, ["bound"], tables)


# Keyed rules -------------------------------------------------------------


def check_primary_key(db, tables=None) -> DataFrame:
    """Key values that are null in any key column or carried by two or more
    rows, exact copies included."""
    parts = []
    for s in _tables(tables):
        keys = list(s.key)
        any_null = None
        for k in keys:
            any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
        counted = db[s.name].groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            counted.where(any_null | (F.col("n") > 1)).select(
                F.lit(s.name).alias("table_name"), F.lit("primary_key").alias("rule"), s.row_key().alias("row_key")
            )
        )
    out = _union(parts)
    return (out if out is not None else _empty(db)).distinct()


def check_unique(db, tables=None) -> DataFrame:
    """Rows whose unique text column equals another row's value, ignoring case
    and accents (not spaces), where the primary keys differ. Every row of a
    colliding group is reported."""
    parts = []
    for s in _tables(tables):
        for c in s.unique:
            vals = db[s.name].where(F.col(c).isNotNull()).select(s.row_key().alias("row_key"), folded(c).alias("v"))
            colliding = (
                vals.groupBy("v")
                .agg(F.min("row_key").alias("lo"), F.max("row_key").alias("hi"))
                .where(F.col("lo") != F.col("hi"))
                .select("v")
            )
            parts.append(
                vals.join(colliding, "v", "left_semi").select(
                    F.lit(s.name).alias("table_name"), F.lit(f"unique:{c}").alias("rule"), "row_key"
                )
            )
    out = _union(parts)
    return (out if out is not None else _empty(db)).distinct()


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-null values of `child.column` with no parent row."""
    values = child.select(column).where(F.col(column).isNotNull()).distinct()
    keys = parent.select(F.col(parent_column).alias(column))
    return values.join(keys, column, "left_anti")


def check_foreign_keys(db, tables=None) -> DataFrame:
    """Non-null references with no parent row.

    Per child table, each reference column is reduced to its orphan values
    first; the child is then read once and left-joined to every (usually
    tiny, so broadcast) orphan set, flagging all of its references in one
    pass."""
    parts = []
    for s in _tables(tables):
        if not s.foreign_keys:
            continue
        child = db[s.name].select(s.row_key().alias("row_key"), *[fk.column for fk in s.foreign_keys])
        flags = []
        for fk in s.foreign_keys:
            hit = f"_orphan_{fk.column}"
            orphans = orphan_values(db[s.name], fk.column, db[fk.parent], fk.parent_column).withColumn(hit, F.lit(True))
            child = child.join(orphans, fk.column, "left")
            flags.append(F.when(F.col(hit), F.lit(f"foreign_key:{s.name}.{fk.column}")))
        parts.append(
            child.select(
                F.lit(s.name).alias("table_name"),
                F.explode(F.array_compact(F.array(*flags))).alias("rule"),
                "row_key",
            )
        )
    out = _union(parts)
    return (out if out is not None else _empty(db)).distinct()


def relationship_profile(db) -> DataFrame:
    """One row per declared relationship with its delete rule and the number
    of child rows (as stored) that are linked, null or orphaned."""
    parts = []
    for s in SCHEMA_TABLES:
        for fk in s.foreign_keys:
            per_value = db[s.name].groupBy(fk.column).agg(F.count(F.lit(1)).alias("n"))
            parents = db[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct().withColumn("has_parent", F.lit(True))
            joined = per_value.join(parents, fk.column, "left")
            parts.append(
                joined.agg(
                    F.coalesce(F.sum(F.when(F.col("has_parent"), F.col("n"))), F.lit(0)).cast("long").alias("linked_rows"),
                    F.coalesce(F.sum(F.when(F.col(fk.column).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
                    F.coalesce(
                        F.sum(F.when(F.col(fk.column).isNotNull() & F.col("has_parent").isNull(), F.col("n"))), F.lit(0)
                    ).cast("long").alias("orphan_rows"),
                ).select(
                    F.lit(s.name).alias("child_table"),
                    F.lit(fk.column).alias("child_column"),
                    F.lit(fk.parent).alias("parent_table"),
                    F.lit(fk.parent_column).alias("parent_column"),
                    F.lit(fk.on_delete).alias("on_delete"),
                    "linked_rows",
                    "null_rows",
                    "orphan_rows",
                )
            )
    return _union(parts)


def integrity_audit(db, tables=None) -> DataFrame:
    """Every violation of every declared rule, each distinct triple once.

    The four row-local kinds share one scan per table."""
    parts = [
        row_local_violations(db, list(ROW_LOCAL), tables),
        check_primary_key(db, tables),
        check_unique(db, tables),
        check_foreign_keys(db, tables),
    ]
    return _union(parts).distinct()


def violation_counts(violations: DataFrame) -> DataFrame:
    """Number of violating keys per table and rule."""
    return violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


# DuckDB statements of the same checks, used to test them ------------------

_RULE_SQL = {
    "pages_positive": "pages > 0",
    "total_positive": "total_copies > 0",
    "available_nonnegative": "available_copies >= 0",
    "chk_available_copies": "available_copies <= total_copies",
    "chk_membership_dates": "membership_end_date IS NULL OR membership_end_date > membership_start_date",
    "chk_birth_date": "date_of_birth <= membership_start_date",
    "chk_return_after_borrow": "return_date IS NULL OR return_date >= transaction_date",
    "chk_due_after_transaction": "due_date IS NULL OR due_date >= transaction_date",
    "chk_expiry_after_reservation": "expiry_date > reservation_date",
}


def _key_sql(s: TableSpec) -> str:
    return " || ':' || ".join(f"CAST({k} AS VARCHAR)" for k in s.key)


def _fold_sql(x: str) -> str:
    return f"lower(strip_accents({x}))"


def _select(s: TableSpec, rule: str, where: str, frm: str | None = None) -> str:
    return f"SELECT '{s.name}' AS table_name, '{rule}' AS rule, {_key_sql(s)} AS row_key FROM {frm or s.name} WHERE {where}"


def _not_null_sql() -> list[str]:
    return [_select(s, f"not_null:{c.name}", f"{c.name} IS NULL") for s in SCHEMA_TABLES for c in s.columns if c.required]


def _rules_sql() -> list[str]:
    return [_select(s, f"check:{r.name}", f"NOT ({_RULE_SQL[r.name]})") for s in SCHEMA_TABLES for r in s.rules]


def _enum_sql() -> list[str]:
    out = []
    for s in SCHEMA_TABLES:
        for c in s.columns:
            if c.enum:
                allowed = ", ".join(_fold_sql(f"'{v}'") for v in c.enum)
                out.append(_select(s, f"enum:{c.name}", f"{_fold_sql(c.name)} NOT IN ({allowed})"))
    return out


def _bound_sql() -> list[str]:
    out = []
    for s in SCHEMA_TABLES:
        for c in s.columns:
            if c.max_chars:
                out.append(_select(s, f"bound:{c.name}", f"length({c.name}) > {c.max_chars}"))
            if c.text:
                out.append(_select(s, f"bound:{c.name}", f"strlen({c.name}) > {TEXT_MAX_BYTES}"))
        for y in s.extra.get("year_columns", ()):
            out.append(_select(s, f"bound:{y}", f"NOT ({y} = 0 OR {y} BETWEEN 1901 AND 2155)"))
    return out


def _pk_sql() -> list[str]:
    out = []
    for s in SCHEMA_TABLES:
        keys = ", ".join(s.key)
        nulls = " OR ".join(f"{k} IS NULL" for k in s.key)
        frm = f"(SELECT {keys}, count(*) AS n FROM {s.name} GROUP BY {keys})"
        out.append(_select(s, "primary_key", f"{nulls} OR n > 1", frm))
    return out


def _unique_sql() -> list[str]:
    out = []
    for s in SCHEMA_TABLES:
        for c in s.unique:
            frm = (
                f"(SELECT *, count(DISTINCT {_key_sql(s)}) OVER (PARTITION BY {_fold_sql(c)}) AS k "
                f"FROM {s.name} WHERE {c} IS NOT NULL)"
            )
            out.append(_select(s, f"unique:{c}", "k > 1", frm))
    return out


def _fk_sql() -> list[str]:
    out = []
    for s in SCHEMA_TABLES:
        for fk in s.foreign_keys:
            where = f"{fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_column} FROM {fk.parent})"
            out.append(_select(s, f"foreign_key:{s.name}.{fk.column}", where))
    return out


def _distinct_union(parts: list[str]) -> str:
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


CHECK_NOT_NULL_SQL = _distinct_union(_not_null_sql())
CHECK_ROW_RULES_SQL = _distinct_union(_rules_sql())
CHECK_ENUM_DOMAINS_SQL = _distinct_union(_enum_sql())
CHECK_TYPE_BOUNDS_SQL = _distinct_union(_bound_sql())
CHECK_PRIMARY_KEY_SQL = _distinct_union(_pk_sql())
CHECK_UNIQUE_SQL = _distinct_union(_unique_sql())
CHECK_FOREIGN_KEYS_SQL = _distinct_union(_fk_sql())
INTEGRITY_AUDIT_SQL = _distinct_union(
    _not_null_sql() + _rules_sql() + _enum_sql() + _bound_sql() + _pk_sql() + _unique_sql() + _fk_sql()
)


def _profile_sql() -> str:
    parts = []
    for s in SCHEMA_TABLES:
        for fk in s.foreign_keys:
            parts.append(
                f"SELECT '{s.name}' AS child_table, '{fk.column}' AS child_column, '{fk.parent}' AS parent_table, "
                f"'{fk.parent_column}' AS parent_column, '{fk.on_delete}' AS on_delete, "
                f"count(*) FILTER (WHERE c.{fk.column} IS NOT NULL AND c.{fk.column} IN (SELECT {fk.parent_column} FROM {fk.parent})) AS linked_rows, "
                f"count(*) FILTER (WHERE c.{fk.column} IS NULL) AS null_rows, "
                f"count(*) FILTER (WHERE c.{fk.column} IS NOT NULL AND c.{fk.column} NOT IN (SELECT {fk.parent_column} FROM {fk.parent})) AS orphan_rows "
                f"FROM {s.name} c"
            )
    return "\nUNION ALL\n".join(parts)


RELATIONSHIP_PROFILE_SQL = _profile_sql()
