"""The tree of conversation beginnings, with what sharing them saves.

Conversations that begin alike share their first nodes. What lies below a node
is found without walking the tree: a tour enters and leaves every node once, so
a subtree is the stretch of the tour between entering and leaving its top, and
sums over it are differences of running sums along the tour. The tour is a
linked list, which is ranked in a distributed way. Neither a long conversation
nor a node with many children has to fit in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.functions.ranking import with_positions
from circulation.llm.list_ranking import SHORT, ranked, running
from circulation.llm.store import Scratch, materialise

NODE = ["depth", "x", "y"]
NOTHING = hashlib.sha256().hexdigest()


def beginnings(turns: DataFrame, conversations: DataFrame, scratch: Scratch) -> DataFrame:
    """One row for each beginning of each conversation, the empty one included.

    A beginning is known by its depth and two 64-bit fingerprints (x, y); those
    of the beginning that is one turn shorter are up_x and up_y. `n_bytes` is
    the length of its last text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    told = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, 64).alias("opening"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    placed = with_positions(told, ["turn", "role", "opening", "a"], ["conv_id"], "depth")
    placed = placed.select("conv_id", "depth", "n_bytes", F.xxhash64("depth", "a", "b").alias("x"), F.xxhash64("b", "depth", "a").alias("y"))
    summed = running(placed, "depth", ["conv_id"], scratch, xors=("x", "y"))
    up = (F.col(f"{c}_so_far").bitwiseXOR(F.col(c)).alias(f"up_{c}") for c in ("x", "y"))
    nothing = F.lit(0).cast("long")
    empty = conversations.select("conv_id", nothing.alias("depth"), nothing.alias("x"), nothing.alias("y"), F.lit(None).cast("long").alias("up_x"), F.lit(None).cast("long").alias("up_y"), nothing.alias("n_bytes"))
    return scratch.keep(summed.select("conv_id", "depth", F.col("x_so_far").alias("x"), F.col("y_so_far").alias("y"), *up, "n_bytes").unionByName(empty))


def id_digests(members: DataFrame) -> DataFrame:
    """The SHA-256 of each node's conversation ids, ascending and joined by commas: node, digest. Ids are read as a stream, however many a node has."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, hashed = None, hashlib.sha256()
        for batch in batches:
            node, ids, done = np.asarray(batch["node"]), batch["conv_id"].to_pylist(), []
            cuts = [0, *(np.flatnonzero(np.diff(node)) + 1).tolist(), len(node)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                if node[a] != current:
                    done.append((current, hashed.hexdigest()))
                    current, hashed = int(node[a]), hashlib.sha256()
                else:
                    hashed.update(b",")
                hashed.update(",".join(map(str, ids[a:b])).encode())
            yield table(done)
        yield table([(current, hashed.hexdigest())])

    def table(done: list[tuple[int | None, str]]) -> pa.RecordBatch:
        done = [d for d in done if d[0] is not None]
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["node", "digest"])

    return members.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node long, digest string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT) -> DataFrame:
    """One row for each distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    - conv_id: the smallest id of the conversations that begin so; depth: the number of turns
    - parent_conv_id: conv_id of the beginning that is one turn shorter, null for the empty one
    - n_convs: how many conversations begin so; n_children: how many beginnings are one turn longer
    - n_leaves: beginnings that nothing continues, from here on
    - saved_bytes: UTF-8 bytes of text that need not be stored or read again if each beginning is kept once, from here on
    - ends_sha256: of the ids of conversations that end here, ascending and joined by commas

    Turns are taken by `turn`, null first, and of equal ones by role, then the
    first 64 characters of the text, then a hash; repeated rows are turns of
    their own. A null role or text counts as empty. Turns without a conv_id are
    left out. `conversations` may list ids (conv_id) of conversations that have
    no turns; by default there are none. Other columns are ignored. Without any
    conversation the result is empty.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    with Scratch(turns.sparkSession, "conversation-trie") as scratch:
        ids = ids.where("conv_id is not null").distinct()
        rows = beginnings(turns, ids, scratch)
        grouped = rows.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *(F.first(c).alias(c) for c in ("up_x", "up_y", "n_bytes")))
        nodes = scratch.keep(grouped.withColumn("node", F.monotonically_increasing_id()))
        above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        nodes = scratch.keep(nodes.join(above, ["depth", "up_x", "up_y"], "left"))

        siblings = scratch.keep(with_positions(nodes.where("parent is not null").select("node", "parent", "conv_id"), ["conv_id"], ["parent"], "rank").select("node", "parent", "rank"))
        follows = siblings.select("parent", (F.col("rank") - 1).alias("rank"), F.col("node").alias("sibling"))
        below = siblings.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"), F.min_by("node", "rank").alias("child"))
        tree = nodes.join(below, "node", "left").join(siblings.join(follows, ["parent", "rank"]).select("node", "sibling"), "node", "left")
        tree = scratch.keep(tree.withColumn("n_children", F.coalesce("n_children", F.lit(0))))

        enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
        steps = F.array(
            F.struct(enter.alias("item"), F.coalesce(F.col("child") * 2, leave).alias("next"), F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved")),
            F.struct(leave.alias("item"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")),
        )
        tour = scratch.keep(tree.select(F.inline(steps)))
        top = tree.where("depth = 0").select("node").first()
        placed = tour.join(ranked(tour, 2 * top.node if top else 0, scratch, short), "item")
        summed = running(placed, "place", [], scratch, sums=("leaves", "saved"))
        # What was summed up to leaving a node, less what was summed before entering it.
        entering = F.col("item") % 2 == 0
        inside = (F.sum(F.when(entering, F.col(c) - F.col(f"{c}_so_far")).otherwise(F.col(f"{c}_so_far"))).alias(c) for c in ("leaves", "saved"))
        subtrees = summed.groupBy(F.shiftright("item", 1).alias("node")).agg(*inside)

        last = rows.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last")).select("conv_id", "last.*")
        ends = id_digests(last.join(nodes.select(*NODE, "node"), NODE))
        found = tree.join(subtrees, "node").join(ends, "node", "left")
        return materialise(
            found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"), F.coalesce("digest", F.lit(NOTHING)).alias("ends_sha256")),
            "conversation-trie",
        )
