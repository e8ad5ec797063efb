"""Exact positions within ordered groups without a window over a whole group.

`row_number().over(Window.partitionBy(g).orderBy(o))` sends every row of a
group to one task; one book or member holding a third of the rows would make
that task the whole job. Instead the rows are range-partitioned by
`(g, o)` into balanced chunks and sorted within each chunk, where
`monotonically_increasing_id` then increases in `(g, o)` order. A small
aggregate per (group, chunk) gives each group's first id in the chunk and the
number of its rows in earlier chunks, so a row's position is
`earlier + (id - first) + 1`. Only the per-chunk summary table (groups times
chunks, at most) is windowed.

The tagged rows are checkpointed (reliably, into the session's shared
checkpoint folder) before they are used twice, so the summary and the rows
see the same chunks even if adaptive execution would coalesce the two scans
differently or a task is retried. The order must be total (end it with a
unique column) so positions are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circulation.runtime import shared_dir


def with_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """`df` plus a 1-based `name` column numbering rows within each group."""
    groups = list(groups)
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    keys = [F.col(g) for g in groups] + order
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_chunk", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    shared_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    stats = tagged.groupBy(*groups, "_chunk").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*groups) if groups else Window).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    s = stats.select(*[F.col(g).alias(f"_g_{g}") for g in groups], F.col("_chunk").alias("_c"), "_first", "_before")
    cond = F.col("_chunk") == F.col("_c")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    out = tagged.join(s, cond)
    return out.withColumn(name, (F.col("_before") + F.col("_rid") - F.col("_first") + 1).cast("long")).drop(
        "_chunk", "_rid", "_c", "_first", "_before", "_n", *[f"_g_{g}" for g in groups]
    )
