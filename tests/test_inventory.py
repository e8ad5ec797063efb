import random

import pytest

from circulation.operators import inventory as inv
from circulation.sources import load_db
from circulation.sources.tables import Db
from oracle import assert_same


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_apply_borrows_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(inv.apply_borrows(load_db(spark, root)), root, inv.APPLY_BORROWS_SQL)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_apply_returns_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    res = inv.apply_returns(load_db(spark, root))
    assert_same(res.stock, root, inv.APPLY_RETURNS_SQL)
    per_book = {r["book_id"]: (r["accepted"], r["rejected"]) for r in res.stock.collect()}
    flags = {}
    for r in res.events.collect():
        a, j = flags.get(r["book_id"], (0, 0))
        flags[r["book_id"]] = (a + r["accepted"], j + (not r["accepted"]))
    assert flags == per_book


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_replay_inventory_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(inv.replay_inventory(load_db(spark, root)), root, inv.REPLAY_INVENTORY_SQL)


def sequential_model(books, events):
    stock = {b: min(max(a, 0), t) for b, t, a in books}
    total = {b: t for b, t, _ in books}
    seen = set()
    for seq, book, op, typ, ret in sorted(events):
        if seq in seen or book not in stock:
            continue
        seen.add(seq)
        d = -1 if (op == "insert" and typ.lower() == "borrow") else (1 if (op == "update" and typ.lower() == "return" and ret) else 0)
        stock[book] = min(max(stock[book] + d, 0), total[book])
    return stock


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_equals_sequential_model_across_many_chunks(spark, seed):
    import datetime as dt

    rnd = random.Random(seed)
    books = [(b, rnd.randint(0, 4), rnd.randint(-1, 6)) for b in range(1, 6)]
    events = []
    for i in range(3000):
        seq = rnd.randrange(1, 1 << 50)
        book = 1 if rnd.random() < 0.4 else rnd.randint(1, 7)  # book 1 is hot, 6 and 7 are unknown
        op = rnd.choice(["insert", "update", "delete"])
        typ = rnd.choice(["Borrow", "Return", "borrow", "Renew"])
        ret = dt.date(2024, 1, 1) if rnd.random() < 0.8 else None
        events.append((seq, book, op, typ, ret))
        if rnd.random() < 0.05:
            events.append((seq, book, op, typ, ret))  # redelivered copy
    feed = spark.createDataFrame(events, "seq long, book_id long, op string, transaction_type string, return_date date").repartition(5)
    bdf = spark.createDataFrame(books, "book_id long, total_copies int, available_copies int")
    db = Db(spark, None, {"books": bdf, "stock_feed": feed})
    got = {r["book_id"]: r["available_copies"] for r in inv.replay_inventory(db, chunks=16).collect()}
    assert got == sequential_model(books, events)
