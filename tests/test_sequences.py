"""Jobs whose rows depend on all earlier ones, against plain loops over the same rows."""

import random
import unicodedata
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from library import day, rows

from circulation.functions.walk import walked
from circulation.operators.history import loans_as_of
from circulation.operators.member_changes import apply_member_changes
from circulation.plans import batches, desk, feed, inventory
from circulation.sources import load_db
from circulation.sources.tables import Db

SCALES = ["sf0.001", "odd"]


def fold(text):
    return "".join(c for c in unicodedata.normalize("NFD", text.casefold()) if unicodedata.category(c) != "Mn")


def table(spark, scale, name):
    return [r.asDict() for r in load_db(spark, data_dir(scale))[name].distinct().collect()]


@pytest.mark.parametrize("parts", [1, 7])
def test_levels_of_busy_and_rare_groups(spark, parts):
    rnd = random.Random(parts)
    events = [(0 if rnd.random() < 0.7 else rnd.randint(-3, 3), i, rnd.choice([-1, 0, 1]), 3, rnd.choice([None, 0]), rnd.choice([None, 5])) for i in range(3000)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["i"]: r["before"] for r in walked(spark.createDataFrame(events, "g long, i long, step int, start int, low int, high int"), ["g"], ["i"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    level = {}
    for g, i, step, start, low, high in events:
        x = level.get(g, start)
        assert got[i] == x
        level[g] = min(max(x + step, -(1 << 60) if low is None else low), 1 << 60 if high is None else high)


@pytest.mark.parametrize("scale", SCALES)
def test_lending_within_limits(spark, scale):
    caps = {r["type_id"]: r["max_books_allowed"] for r in table(spark, scale, "member_types")}
    members = {r["member_id"]: r for r in table(spark, scale, "members")}
    held = defaultdict(Counter)
    for r in {r["transaction_id"]: r for r in table(spark, scale, "loan_records")}.values():
        if r["transaction_type"].lower() == "borrow" and r["return_date"] is None:
            held[r["member_id"]][r["book_id"]] += 1
    want = {}
    for r in desk.resolve_desk_requests(spark, data_dir(scale)).where("valid").orderBy("request_id").collect():
        own, m = held[r["member_id"]], members[r["member_id"]]
        if r["action"] == "return":
            own[r["book_id"]] -= own[r["book_id"]] > 0
        elif r["action"] == "borrow":
            cap = caps.get(m["type_id"])
            decision = "unknown_tier" if cap is None else "not_active" if (m["status"] or "").lower() != "active" else "limit_reached" if own.total() >= cap else "granted"
            own[r["book_id"]] += decision == "granted"
            want[r["request_id"]] = (r["member_id"], r["book_id"], decision)
    got = desk.lend_within_limits(spark, data_dir(scale)).collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want


def test_a_busy_member_at_the_limit(spark):
    """One member with many requests, made up so that grants and returns depend on each other."""
    rnd = random.Random(9)
    requests = [(i, None, "M1", f"b{rnd.randint(1, 4)}", "E1", rnd.choice(["borrow", "borrow", "return"]), None, None, None) for i in range(400)]
    tables = {
        "members": rows(spark, "members", "member_id member_number type_id status", [(1, "M1", 1, "ACTIVE")]),
        "member_types": rows(spark, "member_types", "type_id max_books_allowed", [(1, 3)]),
        "books": rows(spark, "books", "book_id isbn", [(i, f"b{i}") for i in range(1, 5)]),
        "staff": rows(spark, "staff", "staff_id employee_id", [(1, "E1")]),
        "loan_records": rows(spark, "loan_records", "transaction_id member_id book_id transaction_type", [(i, 1, 1, "Borrow") for i in range(5)]),
        "desk_requests": spark.createDataFrame(requests, load_db(spark, data_dir())["desk_requests"].schema),
    }
    from circulation.operators.lending import lend_within_limits

    own, want = Counter({1: 5}), {}
    for i, _, _, isbn, _, action, *_ in requests:
        book = int(isbn[1:])
        if action == "return":
            own[book] -= own[book] > 0
        else:
            want[i] = "granted" if own.total() < 3 else "limit_reached"
            own[book] += own.total() < 3
    assert {r["request_id"]: r["decision"] for r in lend_within_limits(Db(spark, None, tables)).collect()} == want and len(set(want.values())) == 2


def changes_by_hand(changes, members, tiers):
    email, out = {m["member_id"]: fold(m["email"]) for m in members}, {}
    began = {m["member_id"]: m["membership_start_date"] for m in members}
    for c in sorted(changes, key=lambda c: c["change_id"]):
        m, end = c["member_id"], c["membership_end_date"]
        mail = None if c["email"] is None else fold(c["email"])
        reason = (
            "unknown_member" if m not in email
            else "unknown_tier" if c["type_id"] is not None and c["type_id"] not in tiers
            else "unknown_status" if c["status"] is not None and c["status"].lower() not in ("active", "suspended", "expired", "cancelled")
            else "date_order" if end is not None and end <= began[m]
            else "email_taken" if mail is not None and any(x == mail and k != m for k, x in email.items())
            else None
        )
        if reason is None and mail is not None:
            email[m] = mail
        out[c["change_id"]] = (m, reason is None, reason)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_member_changes(spark, scale):
    want = changes_by_hand(table(spark, scale, "member_changes"), table(spark, scale, "members"), {r["type_id"] for r in table(spark, scale, "member_types")})
    assert {r[0]: tuple(r)[1:] for r in batches.apply_member_changes(spark, data_dir(scale)).collect()} == want


def test_addresses_that_wander(spark):
    """Made-up members who keep taking over each other's addresses."""
    rnd = random.Random(5)
    members = [(i, f"M{i}", f"{'abcde'[i % 5]}@example.org", "2020-01-01", 1, "active") for i in range(1, 7)]
    changes = [(i, rnd.randint(1, 6), rnd.choice(["a", "B", "ç", "d", "é", "f"]) + "@Example.org", None, None, None) for i in range(24)]
    db = Db(spark, None, {
        "members": rows(spark, "members", "member_id member_number email membership_start_date type_id status", members),
        "member_types": rows(spark, "member_types", "type_id", [(1,)]),
    })
    asked = spark.createDataFrame(changes, load_db(spark, data_dir())["member_changes"].schema)
    done = apply_member_changes(db, asked, day("2024-03-01"))
    own = [{"member_id": m[0], "email": m[2], "membership_start_date": day(m[3])} for m in members]
    want = changes_by_hand([dict(zip(asked.columns, c)) for c in changes], own, {1})
    assert {r[0]: tuple(r)[1:] for r in done.outcomes.collect()} == want and {w[1] for w in want.values()} == {True, False}
    last = {m[0]: m[2] for m in members} | {c[1]: c[2] for c in changes if want[c[0]][1]}
    assert {r["member_id"]: r["email"] for r in done.members.collect()} == last


@pytest.mark.parametrize("scale", SCALES)
def test_stockouts(spark, scale):
    stock = {b["book_id"]: [min(max(b["available_copies"], 0), b["total_copies"]), b["total_copies"]] for b in table(spark, scale, "books")}
    out = {b: [[None, None, None, None, 0]] if x == 0 else [] for b, (x, _) in stock.items()}
    for e in sorted(table(spark, scale, "stock_feed"), key=lambda e: e["seq"]):
        kind, b = e["transaction_type"].lower(), e["book_id"]
        step = -1 if (e["op"], kind) == ("insert", "borrow") else (e["op"], kind) == ("update", "return") and e["return_date"] is not None
        if b in stock and step:
            x, total = stock[b]
            stock[b][0] = y = min(max(x + step, 0), total)
            if x > 0 and y == 0:
                out[b].append([e["seq"], None, e["event_time"], None, 0])
            elif x == 0 and y > 0:
                out[b][-1][1], out[b][-1][3] = e["seq"], e["event_time"]
            elif x == 0 and step < 0:
                out[b][-1][4] += 1
    want = {(b, i + 1, *p) for b, periods in out.items() for i, p in enumerate(periods)}
    assert {tuple(r) for r in inventory.stockout_periods(spark, data_dir(scale)).collect()} == want


def test_loans_as_of_any_change(spark):
    versions = feed.loan_version_history(spark, data_dir())
    events = sorted(table(spark, "sf0.001", "stock_feed"), key=lambda e: e["seq"])
    current = {}
    for i, e in enumerate(events):
        current[e["transaction_id"]] = e["return_date"]
        if e["op"] == "delete":
            del current[e["transaction_id"]]
        if i % 900 == 500:
            assert {r["transaction_id"]: r["return_date"] for r in loans_as_of(versions, e["seq"]).collect()} == current
