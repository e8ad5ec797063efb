import pytest

from circulation.operators import integrity as ic
from circulation.sources import load_db
from oracle import assert_same

CASES = [
    ("check_not_null", ic.check_not_null, ic.CHECK_NOT_NULL_SQL),
    ("check_row_rules", ic.check_row_rules, ic.CHECK_ROW_RULES_SQL),
    ("check_enum_domains", ic.check_enum_domains, ic.CHECK_ENUM_DOMAINS_SQL),
    ("check_type_bounds", ic.check_type_bounds, ic.CHECK_TYPE_BOUNDS_SQL),
    ("check_primary_key", ic.check_primary_key, ic.CHECK_PRIMARY_KEY_SQL),
    ("check_unique", ic.check_unique, ic.CHECK_UNIQUE_SQL),
    ("check_foreign_keys", ic.check_foreign_keys, ic.CHECK_FOREIGN_KEYS_SQL),
    ("relationship_profile", ic.relationship_profile, ic.RELATIONSHIP_PROFILE_SQL),
    ("integrity_audit", ic.integrity_audit, ic.INTEGRITY_AUDIT_SQL),
]


@pytest.mark.parametrize("name,check,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_check_matches_sql(spark, request, scale, name, check, sql):
    root = request.getfixturevalue(scale)
    assert_same(check(load_db(spark, root)), root, sql)


def test_checks_find_planted_faults(spark):
    from circulation.sources.tables import Db

    # Small made-up rows with one planted fault per rule kind.
    books = spark.createDataFrame(
        [(1, "abc", "A", 0, 2, 3, 9, None), (1, "ABC ", "B", 10, 1, 1, None, None), (2, "Àbc", "C", None, 1, -1, None, None)],
        "book_id long, isbn string, title string, pages int, total_copies int, available_copies int, category_id long, publisher_id long",
    )
    cats = spark.createDataFrame([(1, "Fiction")], "category_id long, category_name string")
    pubs = spark.createDataFrame([], "publisher_id long, publisher_name string")
    db = Db(spark, None, {"books": books, "categories": cats, "publishers": pubs})
    got = {tuple(r) for r in ic.check_row_rules(db, ["books"]).collect()}
    assert ("books", "check:pages_positive", "1") in got
    assert ("books", "check:chk_available_copies", "1") in got
    assert ("books", "check:available_nonnegative", "2") in got
    assert not any(r[2] == "2" and r[1] == "check:pages_positive" for r in got)
    assert {tuple(r) for r in ic.check_primary_key(db, ["books"]).collect()} == {("books", "primary_key", "1")}
    fk = {tuple(r) for r in ic.check_foreign_keys(db, ["books"]).collect() if "category" in r[1]}
    assert fk == {("books", "foreign_key:books.category_id", "1")}
    uq = {tuple(r) for r in ic.check_unique(db, ["books"]).collect()}
    assert uq == {("books", "unique:isbn", "1"), ("books", "unique:isbn", "2")}
