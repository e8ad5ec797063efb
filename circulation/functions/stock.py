"""Stock arithmetic of the copy counter.

Each change to a loan moves a book's available copies by `delta` and then
clamps the count into `[0, total]`: a borrow at zero stock is recorded but
takes nothing, a return that would exceed the total is refused. One event is
the function `x -> clamp(x + delta, 0, total)`.

Functions of the form `x -> clamp(x + a, lo, hi)` are closed under
composition: applying `(a1, lo1, hi1)` then `(a2, lo2, hi2)` gives
`(a1 + a2, clamp(lo1 + a2, lo2, hi2), clamp(hi1 + a2, lo2, hi2))`. That lets
a long, ordered run of events be folded in independent chunks and the chunk
summaries folded afterwards, so no book's history must sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands in for minus and plus infinity in the identity function.
UNBOUNDED = 1 << 40


def clamp(x: Column, lo: Column, hi: Column) -> Column:
    return F.least(F.greatest(x, lo), hi)


def identity() -> Column:
    return F.struct(
        F.lit(0).cast("long").alias("a"),
        F.lit(-UNBOUNDED).cast("long").alias("lo"),
        F.lit(UNBOUNDED).cast("long").alias("hi"),
    )


def then(acc: Column, a: Column, lo: Column, hi: Column) -> Column:
    """`acc` followed by the clamp function `(a, lo, hi)`."""
    return F.struct(
        (acc["a"] + a).alias("a"),
        clamp(acc["lo"] + a, lo, hi).alias("lo"),
        clamp(acc["hi"] + a, lo, hi).alias("hi"),
    )


def fold_events(events: Column, total: Column) -> Column:
    """Compose an array of `struct(seq, delta)` in ascending `seq`."""
    t = total.cast("long")
    return F.aggregate(
        F.array_sort(events),
        identity(),
        lambda acc, e: then(acc, e["delta"].cast("long"), F.lit(0).cast("long"), t),
    )


def fold_summaries(parts: Column) -> Column:
    """Compose an array of `struct(pos, a, lo, hi)` in ascending `pos`."""
    return F.aggregate(
        F.array_sort(parts),
        identity(),
        lambda acc, p: then(acc, p["a"], p["lo"], p["hi"]),
    )


def apply(f: Column, x: Column) -> Column:
    return clamp(x.cast("long") + f["a"], f["lo"], f["hi"])


def start_stock() -> Column:
    """Stored available copies limited to `0..total_copies`."""
    return F.least(F.greatest(F.col("available_copies"), F.lit(0)), F.col("total_copies"))


def feed_delta() -> Column:
    """-1 for an inserted Borrow, +1 for an update that leaves the row a Return
    with a return date, 0 for every other change."""
    typ = F.lower(F.col("transaction_type"))
    return (
        F.when((F.col("op") == "insert") & (typ == "borrow"), F.lit(-1))
        .when((F.col("op") == "update") & (typ == "return") & F.col("return_date").isNotNull(), F.lit(1))
        .otherwise(F.lit(0))
    )
