"""Near-duplicate vectors by random-hyperplane signatures, checked by exact cosine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.llm.components import groups
from circulation.llm.store import materialise

BLOCK = 1024


def linked_vectors(vectors: DataFrame, cosine: float = 0.93, tables: int = 12, bits: int = 8, seed: int = 7) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of equal label whose cosine is at least `cosine`.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links) and kept (whether that is its own).
    Vectors that are null, empty, zero or hold null or non-finite values, and
    those without a label, link with nothing. Repeated rows are vectors of
    their own. Other columns are ignored.

    Equal vectors are taken together first. Two vectors meet if the signs of
    their products with `bits` random hyperplanes agree in one of `tables`
    tables: at a cosine of 0.93 that misses one pair in two hundred, and fewer
    above. Each bucket is compared in blocks of about a thousand vectors, so a
    crowded bucket spreads over many tasks.
    """
    own = vectors.select(F.col("vec_id").cast("long").alias("member"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    sound = (
        F.col("label").isNotNull()
        & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    own = own.withColumn("node", F.when(sound, F.xxhash64("label", "vector")))
    distinct = materialise(own.where("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(np.asarray(batch["vector"].offsets))
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(rows))
                matrix = unit(part["vector"], size)
                planes = np.random.default_rng(seed).standard_normal((size, tables * bits))
                signs = (matrix @ planes > 0).reshape(len(rows), tables, bits) @ (1 << np.arange(bits))
                yield pa.RecordBatch.from_arrays([part["node"], pa.array(signs.tolist(), pa.list_(pa.int32()))], ["node", "signs"])

    signs = distinct.select("node", "vector").mapInArrow(signed, "node long, signs array<int>")
    spread = materialise(distinct.join(signs, "node").select("*", F.size("vector").alias("size")), "signed-vectors")
    filed = spread.select("*", F.posexplode("signs").alias("table", "sign"))
    bucket = ["label", "size", "table", "sign"]
    crowd = filed.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    block = F.pmod(F.xxhash64("node", F.lit(seed)), "blocks").cast("int")
    met = (
        filed.join(crowd, bucket)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64(*bucket, F.least("block", "other"), F.greatest("block", "other")).alias("bucket"), (F.col("block") > F.col("other")).alias("second"), (F.col("block") == F.col("other")).alias("within"), "table", "node", "copies", "signs", "vector")
    )
    pairs = materialise(met.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(lambda batches: compared(batches, cosine), "a long, b long, links long"), "vector-links")
    counts = pairs.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    grouped = groups(own.where("node is not null").select("node", "member"), pairs.where("b is not null").select("a", "b"))
    copies = distinct.join(counts, "node", "left").select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    result = grouped.join(copies, "node").select(F.col("member").alias("vec_id"), "n_links", F.col("component").alias("component_id"))
    alone = own.where("node is null").select(F.col("member").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("member").alias("component_id"))
    return result.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def unit(vectors: pa.Array, size: int) -> np.ndarray:
    matrix = np.asarray(vectors.flatten()).reshape(-1, size)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compared(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each bucket as rows arrive in bucket order.

    Yields (a, null, links) with the number of vectors linked to a here, and
    links (a, b, 0) that connect what is connected. A pair that meets in
    several tables counts in the first of them.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        bucket = np.asarray(batch["bucket"])
        cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[-1]["bucket"][0].as_py() != bucket[a]:
                yield from bucket_links(pa.Table.from_batches(held).combine_chunks().to_batches()[0], cosine)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield from bucket_links(pa.Table.from_batches(held).combine_chunks().to_batches()[0], cosine)


def bucket_links(rows: pa.RecordBatch, cosine: float) -> Iterator[pa.RecordBatch]:
    n, table = len(rows), rows["table"][0].as_py()
    if n < 2:
        return
    matrix = unit(rows["vector"], len(rows["vector"][0]))
    near = matrix @ matrix.T >= cosine
    np.fill_diagonal(near, False)
    if not rows["within"][0].as_py():
        second = rows["second"].to_numpy(zero_copy_only=False)
        near &= second[:, None] != second[None, :]
    if not near.any():
        return
    signs = np.asarray(rows["signs"].flatten()).reshape(n, -1)
    for earlier in range(table):
        near &= signs[:, None, earlier] != signs[None, :, earlier]
    node, copies = np.asarray(rows["node"]), np.asarray(rows["copies"])
    links = near @ copies
    some = np.flatnonzero(links)
    yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.nulls(len(some), pa.int64()), pa.array(links[some])], ["a", "b", "links"])
    near, node = near[np.ix_(some, some)], node[some]
    root = np.arange(len(some))
    while len(some):
        least = np.minimum(root, np.where(near, root[None, :], len(some)).min(axis=1))
        if (least == root).all():
            break
        root = least
    joined = np.flatnonzero(root != np.arange(len(root)))
    yield pa.RecordBatch.from_arrays([pa.array(node[joined]), pa.array(node[root[joined]]), pa.array(np.zeros(len(joined), np.int64))], ["a", "b", "links"])
