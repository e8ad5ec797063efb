import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from circulation.operators import recommend as rc
from circulation.sources import load_db
from conftest import data_dir


def test_recommendations_find_held_out_borrows(spark):
    db = load_db(spark, data_dir("sf0.01"))
    m = rc.borrow_matrix(db).cache()
    # Hold out one borrowed book per member, chosen by a hash, and train on the rest.
    ranked = m.withColumn("r", F.row_number().over(Window.partitionBy("member_id").orderBy(F.xxhash64("member_id", "book_id"))))
    held = ranked.where("r = 1").drop("r")
    train = ranked.where("r > 1").drop("r")
    recs = rc.co_borrowing_recommendations(db, k=10, matrix=train).cache()
    members = held.count()
    books = m.select("book_id").distinct().count()
    hits = recs.join(held, ["member_id", "book_id"]).count()
    random_hits = members * 10 / books
    assert hits >= 3 * random_hits
    per_member = recs.groupBy("member_id").agg(F.max("rank").alias("k"), F.count("*").alias("n"))
    assert per_member.where("k > 10 OR n > 10").count() == 0
    # Every member who has at least ten unborrowed books gets exactly ten.
    assert per_member.where("n < 10").count() == 0
    assert per_member.count() == train.select("member_id").distinct().count()
    assert recs.join(train, ["member_id", "book_id"]).count() == 0


def test_best_unborrowed_books_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(rc, "BLOCK", 7)
    rnd = np.random.default_rng(3)
    members, books = rnd.random((30, 4), np.float32), rnd.random((40, 4), np.float32)
    # One member has borrowed all books but three, another one all.
    borrowed = [sorted(rnd.choice(40, n, replace=False).tolist()) for n in [37, 40, *rnd.integers(0, 9, 28)]]
    left = spark.createDataFrame([(u, f.tolist(), b) for u, (f, b) in enumerate(zip(members, borrowed, strict=True))], "id int, features array<float>, borrowed array<int>")
    right = spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(books)], "id int, features array<float>")
    best = rc.best_unborrowed(left, right, 5).collect()
    expected = set()
    for u, scores in enumerate(members @ books.T):
        free = [i for i in np.argsort(-scores).tolist() if i not in borrowed[u]]
        expected |= {(u, i) for i in free[:5]}
    # No more than the wanted rows leave the comparison, however long a history is.
    assert len(best) == len(expected)
    assert {(r.u, r.i) for r in best} == expected
