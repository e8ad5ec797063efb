"""Who gets a returned copy, what to buy, and what a search finds, against plain loops over the same rows."""

import random
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from library import day, library, rows

from circulation.operators.holds import fulfilled_holds
from circulation.operators.purchases import copies_lacking, copies_to_buy
from circulation.operators.search_index import books_with_words
from circulation.plans import inventory, maintenance, policies
from circulation.sources import load_db

SCALES = ["sf0.001", "odd", "sf0.01"]
AS_OF = day("2024-03-01")


def table(db, name):
    return [r.asDict() for r in db[name].distinct().collect()]


def moves(db):
    """The feed in order, as seq, book, day and -1 for a borrow or 1 for a return."""
    for e in sorted({e["seq"]: e for e in table(db, "stock_feed")}.values(), key=lambda e: e["seq"]):
        kind = (e["op"], e["transaction_type"].lower())
        step = -1 if kind == ("insert", "borrow") else 1 if kind == ("update", "return") and e["return_date"] else 0
        if step:
            yield e["seq"], e["book_id"], e["event_time"].date(), step


def given_by_hand(db):
    waiting = defaultdict(list)
    for h in table(db, "reservations"):
        if (h["status"] or "").lower() == "active":
            waiting[h["book_id"]].append((h["priority_number"], h["reservation_date"], h["reservation_id"], h["expiry_date"]))
    for own in waiting.values():
        own.sort()
    given = {}
    for seq, book, on, step in moves(db):
        first = next((h for h in waiting[book] if h[1] <= on <= h[3]), None) if step > 0 else None
        if first:
            waiting[book].remove(first)
            given[first[2]] = (seq, on)
    return given


@pytest.mark.parametrize("scale", SCALES)
def test_copies_go_to_who_waits_first(spark, scale, tmp_path):
    db, out = load_db(spark, data_dir(scale)), str(tmp_path / "holds")
    given, before = given_by_hand(db), {h["reservation_id"]: h for h in table(db, "reservations")}
    want = {}
    for i, h in before.items():
        if (h["status"] or "").lower() == "active":
            want[i] = (h["book_id"], h["member_id"], "Fulfilled" if i in given else "Expired" if h["expiry_date"] < AS_OF else "Active", *given.get(i, (None, None)))
    got = policies.fulfil_holds(spark, data_dir(scale), AS_OF, out).collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want
    assert {r["reservation_id"] for r in spark.read.parquet(f"{out}/notices").collect()} == set(given)
    after = spark.read.parquet(f"{out}/reservations").collect()
    assert len(after) == len(before)
    for r in after:
        old = before[r["reservation_id"]]
        changed = want.get(r["reservation_id"], (0, 0, "Active"))[2] != "Active"
        assert (r["status"] != old["status"], r["updated_at"] != old["updated_at"]) == (changed, changed)


def test_one_wanted_book_with_late_events(spark):
    """Holds and returns made up so that spans overlap and days do not follow the order of the feed."""
    rnd = random.Random(3)
    date = [f"2024-01-{d:02}" for d in range(1, 32)]
    holds = []
    for i in range(300):
        a = rnd.randint(0, 29)
        holds.append((i, i, rnd.choice([1, 1, 1, 2]), date[a], date[rnd.randint(a, 30)], rnd.choice(["Active", "ACTIVE", "Cancelled", None]), rnd.randint(1, 5)))
    feed = [(i, 1000 + i, rnd.choice([1, 1, 1, 2, 3]), "update", "Return", "2024-01-09", f"{rnd.choice(date)} 23:30:00") for i in range(150)]
    db = library(spark).replace(
        reservations=rows(spark, "reservations", "reservation_id member_id book_id reservation_date expiry_date status priority_number", holds),
        stock_feed=rows(spark, "stock_feed", "seq transaction_id book_id op transaction_type return_date event_time", feed + feed[:40]),
    )
    want = given_by_hand(db)
    assert {r[0]: tuple(r)[1:] for r in fulfilled_holds(db).collect()} == want and len(want) > 80


def purchases_by_hand(db, percent=5):
    own = defaultdict(list)
    for _, book, _, step in moves(db):
        own[book].append(step)

    def unmet(b, more):
        total = max(b["total_copies"], 0)
        x, missed = min(max(b["available_copies"], 0), total) + more, 0
        for step in own[b["book_id"]]:
            missed += step < 0 and x == 0
            x = min(max(x + step, 0), total + more)
        return missed

    for b in table(db, "books"):
        borrows, more = own[b["book_id"]].count(-1), 0
        while unmet(b, more) * 100 > borrows * percent:
            more += 1
        yield b["book_id"], borrows, unmet(b, 0), more


@pytest.mark.parametrize("scale", SCALES)
def test_copies_to_buy(spark, scale):
    got = [tuple(r) for r in inventory.copies_to_buy(spark, data_dir(scale)).collect()]
    assert sorted(got) == sorted(purchases_by_hand(load_db(spark, data_dir(scale))))


def test_exactly_the_allowed_share_is_enough(spark):
    feed = [(i, i, 11, "insert", "Borrow", "2024-01-09 10:00:00") for i in range(20)] + [(99, 1, 13, "insert", "Borrow", "2024-01-09 10:00:00")]
    books = rows(spark, "books", "book_id isbn title total_copies available_copies", [(11, "a", "a", 3, 9), (12, "b", "b", -2, 1), (13, "c", "c", -2, 0)])
    db = library(spark).replace(books=books, stock_feed=rows(spark, "stock_feed", "seq transaction_id book_id op transaction_type event_time", feed))
    assert sorted(tuple(r) for r in copies_to_buy(db).collect()) == [(11, 20, 17, 16), (12, 0, 0, 0), (13, 1, 1, 1)]


@pytest.mark.parametrize("parts", [1, 7])
def test_one_pass_tells_what_any_number_of_copies_meets(spark, parts):
    """Borrows and returns made up so that the busy book goes on over several chunks."""
    rnd = random.Random(5)
    events = [(book, seq, rnd.random() < (0.6 if seq < 300 else 0.45), total, out) for book, n, total, out in [(1, 9, 2, 2), (2, 700, 4, 1), (3, 30, 0, 0)] for seq in range(n)]
    got = defaultdict(list)
    for book, more in copies_lacking(spark.createDataFrame(events, "book_id long, seq long, borrow boolean, total long, out long"), parts).collect():
        got[book].append(more)
    for book in got:
        own = [e for e in events if e[0] == book]
        for more in range(max(got[book]) + 2):
            copies, unmet = own[0][3] - own[0][4] + more, 0
            for _, _, borrow, total, _ in own:
                unmet += borrow and copies == 0
                copies = min(max(copies + (-1 if borrow else 1), 0), total + more)
            assert unmet == sum(m > more for m in got[book])
        assert len(got[book]) == sum(e[2] for e in own)


def words_by_hand(text):
    kept = [c for c in unicodedata.normalize("NFD", (text or "").casefold()) if unicodedata.category(c) != "Mn"]
    return "".join(c if unicodedata.category(c)[0] in "LMN" else "\n" for c in kept).split("\n")


@pytest.mark.parametrize("scale", SCALES)
def test_catalog_index(spark, scale):
    db = load_db(spark, data_dir(scale))
    authors = {a["author_id"]: a for a in table(db, "authors")}
    titles, names = Counter(), Counter()
    books = {b["book_id"]: b["title"] for b in table(db, "books")}
    for b, title in books.items():
        titles.update((w, b) for w in words_by_hand(title) if w)
    for b, a in {(x["book_id"], x["author_id"]) for x in table(db, "book_authors")}:
        if b in books and a in authors:
            names.update((w, b) for part in ("first_name", "last_name") for w in words_by_hand(authors[a][part]) if w)
    both = titles.keys() | names.keys()
    rarity = Counter(w for w, _ in both)
    got = [tuple(r) for r in maintenance.catalog_search_index(spark, data_dir(scale)).collect()]
    assert sorted(got) == sorted((w, b, titles[w, b], names[w, b], rarity[w]) for w, b in both)


def test_searches_ignore_case_and_accents_and_read_few_files(spark, tmp_path):
    titles = ["Straße nach Málaga", "MALAGA: strasse, strasse", "Ὀδυσσεύς", "x-1/2"]
    db = library(spark)
    books = rows(spark, "books", "book_id isbn title", [(i, str(i), t) for i, t in enumerate(titles)])
    for name in ("authors", "book_authors"):
        db[name].write.parquet(str(tmp_path / f"{name}.parquet"))
    books.write.parquet(str(tmp_path / "books.parquet"))
    index = maintenance.catalog_search_index(spark, str(tmp_path))
    assert [r["book_id"] for r in books_with_words(index, "STRASSE málaga").collect()] == [0, 1]
    assert [r["book_id"] for r in books_with_words(index, "οδυσσευσ").collect()] == [2]
    assert [r["book_id"] for r in books_with_words(index, "2 X").collect()] == [3]
    assert books_with_words(index, "?!").isEmpty()

    out = tmp_path / "large"
    maintenance.catalog_search_index(spark, data_dir("sf0.01"), 16, str(out))
    words = sorted((min(w), max(w)) for w in (pq.read_table(f)["word"].to_pylist() for f in (out / "index").glob("*.parquet")) if w)
    assert len(words) > 8 and all(a[1] <= b[0] for a, b in zip(words, words[1:]))
