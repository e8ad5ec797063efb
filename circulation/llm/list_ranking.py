"""Ranking a linked list that is spread over a cluster, and sums along it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from circulation.llm.store import Scratch

#: A list of at most this many items is walked in one piece.
SHORT = 1 << 16
#: Items in a row that one task sums up.
CHUNK = 1 << 20


def ranked(items: DataFrame, first: int, scratch: Scratch, short: int = SHORT) -> DataFrame:
    """How many items of a list stand before each: item, place.

    `items` holds item and next (null at the end), both 64-bit; `first` is the
    item at the head. Each round takes about a quarter of the items out, namely
    those that draw 1 while the one before draws 0, and lets that one skip
    them. When no more than `short` are left, they are walked one by one. The
    others then get their places back from the one that skipped them. So all
    rounds together move only a few times the list.
    """
    state, removed = scratch.keep(items.select("item", "next", F.lit(1).cast("long").alias("gap"))), []
    while state.count() > short:
        draw = F.when(F.col("item") == first, 0).otherwise(F.pmod(F.xxhash64("item", F.lit(len(removed))), F.lit(2)))
        drawn = state.withColumn("draw", draw)
        ahead = drawn.where("draw = 0").select("item", "next", "gap")
        behind = drawn.where("draw = 1").select(F.col("item").alias("out"), F.col("next").alias("after"), F.col("gap").alias("more"))
        met = scratch.keep(ahead.join(behind, F.col("next") == F.col("out"), "full"))
        removed.append(met.where("item is not null and out is not null").select("out", F.col("item").alias("by"), F.col("gap").alias("offset")))
        left = met.where("item is not null").select("item", F.when(F.col("out").isNull(), F.col("next")).otherwise(F.col("after")).alias("next"), (F.col("gap") + F.coalesce("more", F.lit(0))).alias("gap"))
        state = left.unionByName(met.where("item is null").select(F.col("out").alias("item"), F.col("after").alias("next"), F.col("more").alias("gap")))
    onward, rows, at, place = {r.item: (r.next, r.gap) for r in state.collect()}, [], first, 0
    while at in onward:
        rows.append((at, place))
        at, gap = onward[at]
        place += gap
    places = items.sparkSession.createDataFrame(rows, "item long, place long")
    for out in reversed(removed):
        found = out.join(places.withColumnRenamed("item", "by"), "by").select(F.col("out").alias("item"), (F.col("place") + F.col("offset")).alias("place"))
        places = scratch.keep(places.unionByName(found))
    return places


def running(rows: DataFrame, place: str, groups: list[str], scratch: Scratch, sums: tuple[str, ...] = (), xors: tuple[str, ...] = (), chunk: int = CHUNK) -> DataFrame:
    """`rows` with the sum or exclusive or of columns over all rows of a group up to their own `place`, as `<column>_so_far`.

    `place` counts each group's rows without gaps. A group of any length is
    summed in chunks, and only one row a chunk is looked at as a whole.
    """
    keys, names = [*groups, "chunk"], [*sums, *xors]

    def total(name: str, over: WindowSpec) -> Column:
        return (F.sum if name in sums else F.bit_xor)(name).over(over)

    inside = Window.partitionBy(*keys).orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    inner = rows.withColumn("chunk", F.floor(F.col(place) / chunk))
    inner = scratch.keep(inner.withColumns({f"{n}_so_far": total(n, inside) for n in names}))
    last = inner.groupBy(*keys).agg(*((F.sum if n in sums else F.bit_xor)(n).alias(n) for n in names))
    before = Window.partitionBy(*groups).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    last = last.select(*keys, *(total(n, before).alias(f"{n}_before") for n in names)).where("chunk > 0")
    joined = inner.join(last, keys, "left")
    both = {n: (F.col(f"{n}_so_far"), F.coalesce(f"{n}_before", F.lit(0))) for n in names}
    return joined.withColumns({f"{n}_so_far": a + b if n in sums else a.bitwiseXOR(b) for n, (a, b) in both.items()}).drop("chunk", *(f"{n}_before" for n in names))
