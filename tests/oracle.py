"""Comparison of a DataFrame with DuckDB running SQL over the same Parquet tables."""

import datetime as dt
import decimal
import functools
import inspect
import os

import duckdb

TABLES = (
    "categories publishers authors books book_authors member_types members staff "
    "loan_records reservations stock_feed desk_requests loan_export member_changes"
).split()


SNAPSHOT_DAY = dt.date(2024, 3, 1)


def on_snapshot_day(build):
    """The job on the day that the reference SQL is written for, if it depends on a day."""
    return functools.partial(build, as_of=SNAPSHOT_DAY) if "as_of" in inspect.signature(build).parameters else build


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)


def rows_of_sql(root, sql):
    con = duck(root)
    out = sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=key)
    con.close()
    return out


def assert_same(df, root, sql, ordered=False):
    if ordered:
        got = [tuple(norm(v) for v in r) for r in df.collect()]
        con = duck(root)
        want = [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]
        con.close()
    else:
        got = rows_of_spark(df)
        want = rows_of_sql(root, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
