"""Exact joining of documents by the Jaccard similarity of their shingle sets.

Equal sets are taken together first. A set can only have a partner if enough
of its shingles occur elsewhere; a sketch of shingle counts drops the others.
The rest are indexed by their rarest shingles, as many as any partner must
share one of. Lists of that index are read with two kinds of skipping:

- Within lists: sets are filed by position and size, and a pair is skipped
  when what is left of either set could not reach the wanted overlap.
- Between sets: each set is first compared with one leading set of its lists,
  then with another. Sets that link take over each other's group,
  and a list is only read further where it still holds sets of several groups.
- In long lists, sets are never compared as a whole. How each differs from the
  leading set is known, and the overlap of two sets follows from that of the
  leading set and what their differences share. So only sets meet that share
  enough of their differences, which are short and rarely alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.llm.components import components, groups
from circulation.llm.rolling import Prefix, Texts, mix, slices, words
from circulation.llm.sketch import cells_for, sketch
from circulation.llm.store import Scratch, materialise

COMMON = 16
TURNS = 2
#: Lists with more sets than this are joined by differences.
LONG = 64


def shingles(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles of `size` words, A-Z taken as a-z. A shorter text is one shingle; one without words has none."""
    data = texts.data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    found = words(texts, data)
    prefix = Prefix(found.code)
    every = prefix.windows(size)
    for a, b in zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(every[a : b - size + 1])
            yield own[np.r_[True, own[1:] != own[:-1]]]
        else:
            yield mix(prefix.spans(np.array([a]), np.array([b]))) if b > a else every[:0]


def jaccard_groups(docs: DataFrame, percent: int = 75, size: int = 5, long: int = LONG) -> DataFrame:
    """Group documents linked by 100 * intersection >= `percent` * union of their `size`-word shingle sets.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    by links. Texts without words (null, empty, white space) link with
    nothing. Rows that share a doc_id are rows of their own; rows with a null
    doc_id take part but never name a component unless all its ids are null.
    Other columns are ignored.
    """

    def counted(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in slices(batch["text"]):
            yield np.concatenate(list(shingles(texts, size)))

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # A set stays if most of its shingles are reported, so one row is precise enough.
    cells = cells_for(docs, 1 / 2, rows=1)
    seen = sketch(docs.select("text"), counted, cells=cells, rows=1)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"], 1 << 22):
                sets = [own for part in slices(batch["text"].slice(texts.first, texts.last - texts.first)) for own in shingles(part, size)]
                length = np.array(list(map(len, sets)))
                flags = seen.reported(np.concatenate(sets))
                twice = np.diff(np.r_[0, np.cumsum(flags)][np.r_[0, np.cumsum(length)]])
                node = [int(np.bitwise_xor.reduce(own)) ^ int(own.sum(dtype=np.uint64)) * 3 & 0xFFFFFFFFFFFFFFFF for own in sets]
                may = (length > 0) & (100 * twice >= percent * length)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(sets)), pa.array(length, pa.int64()), pa.array(np.array(node, np.uint64).view(np.int64), mask=length == 0),
                     pa.array([own.tobytes() if ok else None for own, ok in zip(sets, may.tolist(), strict=True)], pa.binary())],
                    ["doc_id", "n_shingles", "node", "shingles"],
                )

    with Scratch(docs.sparkSession, "shingles") as scratch:
        table = scratch.keep(docs.mapInArrow(described, "doc_id long, n_shingles long, node long, shingles binary"))
        seen.drop()
        sets = scratch.keep(table.where("shingles is not null").groupBy("node").agg(F.first("shingles").alias("shingles")))
        links = similar_sets(sets, percent, cells // 4, long, scratch)
        grouped = groups(table.where("node is not null").select("node", F.col("doc_id").alias("member"), "n_shingles"), links)
        alone = table.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
        return materialise(grouped.select(F.col("member").alias("doc_id"), "n_shingles", F.col("component").alias("component_id")).unionByName(alone), "document-groups")


def similar_sets(sets: DataFrame, percent: int, cells: int, long: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) between distinct sets (node, shingles) that join all sets connected by sufficient similarity."""

    def members(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for own in batch["shingles"]:
            yield np.frombuffer(own.as_buffer(), np.uint64)

    seen, common = sketch(sets.select("shingles"), members, cells=cells), sketch(sets.select("shingles"), members, COMMON, cells)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for node, own in zip(batch["node"].to_pylist(), members(batch), strict=True):
                twice = own[seen.reported(own)]
                n, left = len(own), len(twice)
                need = -(-percent * n // 100)
                take = n - need + 1 - (n - left)
                if take > 0:
                    rarest = twice[np.argsort(common.reported(twice), kind="stable")][:take]
                    for column, values in zip(columns, (rarest.view(np.int64), np.full(take, node), np.full(take, n), np.full(take, left), np.arange(take)), strict=True):
                        column.append(values)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()), strict=True)], ["shingle", "node", "n", "found", "place"])

    lists = scratch.keep(sets.mapInArrow(indexed, "shingle long, node long, n int, found int, place int"))
    seen.drop()
    common.drop()
    placed, links = lists.withColumn("component", F.col("node")), None
    for turn in range(TURNS):
        # The set with the smallest share of shingles of its own leads first, then any other.
        order = (1 - F.col("found") / F.col("n")) if turn == 0 else F.xxhash64("node", F.lit(turn))
        lead = placed.groupBy("shingle").agg(F.min(F.struct(order.alias("order"), "node", "component")).alias("lead"))
        shared = placed.join(lead, "shingle").where("component <> lead.component").groupBy("node", F.col("lead.node").alias("lead")).agg(F.count(F.lit(1)).alias("shared"))
        pairs = shared.groupBy("node").agg(F.max_by("lead", F.struct("shared", "lead")).alias("lead")).select(F.col("node").alias("a"), F.col("lead").alias("b"))
        found = scratch.keep(verified(pairs, sets, percent))
        links = found if links is None else links.unionByName(found)
        placed = placed.drop("component").join(components(links).withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
        several = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("shingle")
        placed = scratch.keep(placed.join(several, "shingle", "left_semi"))
    size = placed.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"), F.min(F.struct((1 - F.col("found") / F.col("n")).alias("order"), "node")).alias("lead"))
    crowded = placed.join(size.where(F.col("sets") > long).select("shingle", F.col("lead.node").alias("lead")), "shingle")
    links = links.unionByName(scratch.keep(linked_by_difference(crowded.select("node", "component", "lead").distinct(), sets, percent, scratch)))
    placed = placed.join(size.where(F.col("sets") <= long).select("shingle"), "shingle", "left_semi")
    placed = placed.withColumn("block", F.floor(F.log("n") / F.log(F.lit(100 / percent))))
    left = placed.select("shingle", "block", *(F.col(c).alias(f"{c}_a") for c in ("node", "n", "found", "place", "component")))
    right = placed.withColumn("block", F.explode(F.array("block", F.col("block") + 1, F.col("block") - 1)))
    overlap = F.least(F.col("found") - F.col("place"), F.col("found_a") - F.col("place_a")) + F.least("place", "place_a")
    pairs = (
        left.join(right, ["shingle", "block"])
        .where("node_a < node and component_a <> component")
        .where(100 * overlap >= percent * (F.col("n") + F.col("n_a") - overlap))
        .groupBy(F.col("node_a").alias("a"), F.col("node").alias("b"), "n", "n_a")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    # Beyond the shingles that both have in the index, no more than either's unindexed rest can agree.
    most = F.least(F.col("shared") + F.greatest(*(F.ceil(F.col(c) * percent / 100) - 1 for c in ("n", "n_a"))), "n", "n_a")
    pairs = pairs.where(100 * most >= percent * (F.col("n") + F.col("n_a") - most)).select("a", "b")
    return links.unionByName(verified(pairs, sets, percent))


def linked_by_difference(led: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) between sets of one lead (node, component, lead) that join all that are similar enough.

    Take a set that lacks x shingles of the lead's l and has y others, and let
    its weight be w = 100x + percent * y. It links with the lead if
    w <= (100 - percent) * l. Two sets whose differences share s shingles link if
    (100 + percent) * s >= w + w' - (100 - percent) * l. If that needs no shared
    one, both link with the lead. Otherwise they meet in a shingle so early in
    both differences that enough can follow. Shingles that the lead lacks come
    first, as they are rare.
    """

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(8)]
            rows = zip(batch["lead"].to_pylist(), batch["node"].to_pylist(), batch["component"].to_pylist(), batch["own"], batch["leading"], strict=True)
            for lead, node, component, own, leading in rows:
                own, leading = (np.frombuffer(x.as_buffer(), np.uint64) for x in (own, leading))
                more, less = np.setdiff1d(own, leading, assume_unique=True), np.setdiff1d(leading, own, assume_unique=True)
                weight, slack, n = 100 * len(less) + percent * len(more), (100 - percent) * len(leading), len(more) + len(less)
                # The least that any partner must share: see above, with a partner's weight at least `percent` for each shared shingle.
                least = max(1, weight // (100 + percent) + 1 if weight <= slack else -((slack - weight) // 100))
                take = max(0, n - least + 1)
                values = np.r_[more, less][:take].view(np.int64)
                if weight <= slack:  # a row that stands for the link with the lead
                    values, take = np.r_[values, 0], take + 1
                place = np.arange(take)
                if weight <= slack:
                    place[-1] = -1
                for column, x in zip(columns, (np.full(take, lead), values, np.full(take, node), np.full(take, component), place, np.full(take, n), np.full(take, weight), np.full(take, slack)), strict=True):
                    column.append(x)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in columns], ["lead", "shingle", "node", "component", "place", "n", "weight", "slack"])

    both = led.join(sets.select("node", F.col("shingles").alias("own")), "node").join(sets.select(F.col("node").alias("lead"), F.col("shingles").alias("leading")), "lead")
    table = scratch.keep(both.select("lead", "node", "component", "own", "leading").mapInArrow(differences, ", ".join(f"{c} long" for c in ("lead", "shingle", "node", "component", "place", "n", "weight", "slack"))))
    direct = table.where("place = -1 and node <> lead").select(F.col("node").alias("a"), F.col("lead").alias("b"))
    rows = table.where("place >= 0")
    other = rows.select("lead", "shingle", *(F.col(c).alias(f"{c}_a") for c in ("node", "component", "place", "n", "weight")))
    follow = F.least(F.col("n") - F.col("place"), F.col("n_a") - F.col("place_a"))
    pairs = (
        rows.join(other, ["lead", "shingle"])
        .where("node_a < node and component_a <> component")
        .where((100 + percent) * follow >= F.col("weight") + F.col("weight_a") - F.col("slack"))
        .select(F.col("node_a").alias("a"), F.col("node").alias("b"))
        .distinct()
    )
    return direct.unionByName(verified(pairs, sets, percent)).distinct()


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sets are similar enough, by exact comparison."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
    return pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b").select("a", "b", "set_a", "set_b").mapInArrow(compared, "a long, b long")
