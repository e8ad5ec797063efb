"""Book recommendations from co-borrowing.

Members who borrowed the same books are alike, and a member is offered books
their look-alikes borrowed. Counting co-borrowed pairs directly would emit
every pair of books within each member's history, which is quadratic in the
busiest (institutional) account. Instead the member-by-book borrow matrix is
factorised with Spark MLlib's implicit-feedback ALS: books that share
borrowers get close factors, and a member's score for a book is the product
of their factors. Training is distributed by blocks of members and books.
Recommending compares each block of members with all blocks of books in one
task, which leaves out what they borrowed and passes on the best few only.

ALS needs dense integer ids, so member and book ids are numbered with the
exact, skew-safe `with_positions` and mapped back afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circulation.functions.loans import unique_loans
from circulation.functions.ranking import with_positions
from circulation.functions.text import iin
from circulation.schema import TRANSACTION_TYPES

#: Members or books in one block.
BLOCK = 2048


def borrow_matrix(db) -> DataFrame:
    """`member_id, book_id, borrows`: how often each member borrowed each
    known book (any loan row of a known type counts once per transaction)."""
    loans = unique_loans(
        db["loan_records"].where(iin("transaction_type", TRANSACTION_TYPES)).select("transaction_id", "member_id", "book_id")
    )
    known = loans.join(db["books"].select("book_id"), "book_id", "left_semi").join(
        db["members"].select("member_id"), "member_id", "left_semi"
    )
    return known.groupBy("member_id", "book_id").agg(F.count(F.lit(1)).alias("borrows"))


def co_borrowing_recommendations(
    db,
    k: int = 10,
    rank: int = 16,
    max_iter: int = 10,
    reg_param: float = 5.0,
    alpha: float = 10.0,
    seed: int = 42,
    matrix: DataFrame | None = None,
) -> DataFrame:
    """The `k` books each member has not borrowed that the model scores
    highest (fewer only when fewer remain): `member_id, book_id, score,
    rank` (rank 1 is the strongest)."""
    from pyspark.ml.recommendation import ALS

    m = matrix if matrix is not None else borrow_matrix(db)
    members = with_positions(m.select("member_id").distinct(), ["member_id"], (), "u")
    books = with_positions(m.select("book_id").distinct(), ["book_id"], (), "i")
    train = (
        m.join(members, "member_id")
        .join(books, "book_id")
        .select(F.col("u").cast("int"), F.col("i").cast("int"), F.col("borrows").cast("float"))
    )
    als = ALS(
        userCol="u",
        itemCol="i",
        ratingCol="borrows",
        implicitPrefs=True,
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        alpha=alpha,
        nonnegative=True,
        coldStartStrategy="drop",
        seed=seed,
        # Training drops the shuffle files of earlier iterations only when it checkpoints.
        checkpointInterval=2,
    )
    model = als.fit(train)

    borrowed = train.groupBy(F.col("u").alias("id")).agg(F.collect_list("i").alias("borrowed"))
    fresh = best_unborrowed(model.userFactors.join(borrowed, "id"), model.itemFactors, k)
    out = fresh.join(members.select(F.col("u").cast("int").alias("u"), "member_id"), "u").join(
        books.select(F.col("i").cast("int").alias("i"), "book_id"), "i"
    )
    # At most k candidates per member.
    by_score = Window.partitionBy("member_id").orderBy(F.desc("score"), "book_id")
    ranked = out.select("member_id", "book_id", "score", F.row_number().over(by_score).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k)


def packed(factors: DataFrame, prefix: str) -> DataFrame:
    """Blocks of rows (id, features, and `borrowed` for members), each as one row of binary arrays, by ascending id."""
    names = [f"{prefix}{c}" for c in ("id", "features", *(("sizes", "borrowed") if "borrowed" in factors.columns else ()))]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                part = part.take(pa.array(np.argsort(np.asarray(part["id"]))))
                arrays = [np.asarray(part["id"], np.int32), np.asarray(part["features"].flatten(), np.float32)]
                if "borrowed" in part.schema.names:
                    arrays += [np.asarray(part["borrowed"].value_lengths(), np.int32), np.asarray(part["borrowed"].flatten(), np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in arrays], names)

    return factors.mapInArrow(pack, ", ".join(f"{n} binary" for n in names))


def best_unborrowed(members: DataFrame, books: DataFrame, k: int) -> DataFrame:
    """For each member (id, features, borrowed) the `k` books (id, features) with the highest scores that are not in `borrowed`: `u, i, score`.

    A task follows one block of members through all blocks of books and holds
    only the best `k` so far, so what is written grows with the members and
    not with the pairs.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, score, item = None, np.zeros(0, np.int32), np.zeros((0, k), np.float32), np.zeros((0, k), np.int32)

        def found() -> pa.RecordBatch:
            row, column = np.nonzero(score > -np.inf)
            return pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(item[row, column]), pa.array(score[row, column].astype(np.float64))], ["u", "i", "score"])

        for batch in batches:
            for at in range(len(batch)):
                u, features, sizes, borrowed, i, other = (batch[c][at].as_buffer() for c in ("u_id", "u_features", "u_sizes", "u_borrowed", "i_id", "i_features"))
                if block is None or not u.equals(block):
                    if block is not None:
                        yield found()
                    block = pa.py_buffer(u.to_pybytes())
                    ids = np.frombuffer(block, np.int32)
                    own = np.frombuffer(features.to_pybytes(), np.float32).reshape(len(ids), -1)
                    rows, taken = np.repeat(np.arange(len(ids)), np.frombuffer(sizes, np.int32)), np.frombuffer(borrowed.to_pybytes(), np.int32)
                    score, item = np.full((len(ids), k), -np.inf, np.float32), np.zeros((len(ids), k), np.int32)
                books_ = np.frombuffer(i, np.int32)
                scores = own @ np.frombuffer(other, np.float32).reshape(len(books_), -1).T
                place = np.minimum(np.searchsorted(books_, taken), len(books_) - 1)
                hit = books_[place] == taken
                scores[rows[hit], place[hit]] = -np.inf
                better = np.flatnonzero(scores.max(axis=1) > score.min(axis=1))
                both = np.concatenate([score[better], scores[better]], axis=1)
                top = np.argpartition(-both, k - 1, axis=1)[:, :k]
                known = np.concatenate([item[better], np.broadcast_to(books_, (len(better), len(books_)))], axis=1)
                score[better], item[better] = np.take_along_axis(both, top, 1), np.take_along_axis(known, top, 1)
        if block is not None:
            yield found()

    tasks = 4 * members.sparkSession.sparkContext.defaultParallelism
    pairs = packed(members, "u_").repartition(tasks).crossJoin(packed(books, "i_").repartition(1).hint("shuffle_replicate_nl"))
    return pairs.mapInArrow(best, "u int, i int, score double")
