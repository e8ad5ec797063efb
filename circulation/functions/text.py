"""Text comparison the way the catalog compares it.

The catalog compares user-facing text ignoring case and accents but not
leading or trailing spaces. Spark's `UNICODE_CI_AI` collation does exactly
that, stays inside generated code, and works for equality, grouping and
joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CATALOG_COLLATION = "UNICODE_CI_AI"


def folded(c: Column | str) -> Column:
    """`c` under the catalog collation (case- and accent-insensitive)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.collate(c, CATALOG_COLLATION)


def folded_eq(c: Column | str, value: str | Column) -> Column:
    v = F.lit(value) if isinstance(value, str) else value
    return folded(c) == folded(v)


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """first name, one space, last name, as stored (null if either is null)."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def ieq(c: Column | str, value: str) -> Column:
    """Case-insensitive equality with a fixed word; spaces still count."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(c) == F.lit(value.lower())


def iin(c: Column | str, values) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(c).isin([v.lower() for v in values])


def declared_spelling(c: Column | str, allowed) -> Column:
    """Map a value equal to an allowed value (ignoring case and accents) to
    its declared spelling; other values become null."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for v in allowed:
        cond = folded(c) == folded(F.lit(v))
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    return out
