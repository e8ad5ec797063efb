"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.llm.store import Scratch, materialise


def components(links: DataFrame) -> DataFrame:
    """For each `id` that a link (a, b) names, its `component`: the smallest id it can reach.

    Alternates two steps until nothing moves: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    The table never holds more links than it began with, each round is written
    out, and the number of rounds grows with the logarithm of the longest chain.
    """
    state, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), None
    with Scratch(links.sparkSession, "components") as scratch:
        while True:
            both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
            larger = both.join(least, "a").where("b > a and b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
            root = larger.groupBy("a").agg(F.min("b").alias("least"))
            smaller = larger.join(root, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
            state = scratch.keep(smaller)
            now = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
            if now == before:
                break
            before = now
        state = materialise(state, "components")
    centres = state.select("b").distinct()
    return state.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(centres.select(F.col("b").alias("id"), F.col("b").alias("component")))


def groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """`members` (node, member) with `component`: the smallest member whose node can be reached, its own node's members included."""
    found = components(links)
    roots = members.join(found.withColumnRenamed("id", "node"), "node", "left").withColumn("root", F.coalesce("component", "node")).drop("component")
    return roots.join(roots.groupBy("root").agg(F.min("member").alias("component")), "root").drop("root")
