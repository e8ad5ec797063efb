import os

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from library import library, rows
from oracle import assert_same

from circulation.operators import editions, history, loan_import
from circulation.operators import mutations
from circulation.operators.policies import too_large
from circulation.plans import batches, feed, maintenance
from circulation.sources import load_db

CASES = {
    "import_loan_export": (batches.import_loan_export, loan_import.IMPORT_LOAN_EXPORT_SQL),
    "insert_whole_batches": (batches.insert_whole_batches, loan_import.INSERT_WHOLE_BATCHES_SQL),
    "merge_duplicate_books": (batches.merge_duplicate_books, editions.MERGE_DUPLICATE_BOOKS_SQL),
    "loan_version_history": (feed.loan_version_history, history.LOAN_VERSION_HISTORY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_same_as_sql(spark, name, scale):
    job, sql = CASES[name]
    found = job(spark, data_dir(scale))
    names = [c for c in found.columns]
    assert_same(found.select(names), data_dir(scale), f"SELECT {', '.join(names)} FROM ({sql})")


def test_imported_loans_and_refused_lines(spark, odd, tmp_path):
    out = str(tmp_path / "import")
    found = batches.import_loan_export(spark, odd, out=out)
    good, old = found.where("accepted").count(), pq.read_table(os.path.join(odd, "loan_records.parquet")).num_rows
    loans = spark.read.parquet(f"{out}/loan_records")
    assert loans.count() == old + good > old
    assert spark.read.parquet(f"{out}/new_loans").select("transaction_id").distinct().count() == good
    refused = spark.read.parquet(f"{out}/rejected")
    assert refused.count() == found.count() - good and {"transaction_date", "reason"} <= set(refused.columns)


def test_no_row_of_a_refused_batch(spark, odd, tmp_path):
    out = str(tmp_path / "batches")
    found = {r["batch_id"]: r for r in batches.insert_whole_batches(spark, odd, out=out).collect()}
    new = spark.read.parquet(f"{out}/new_loans").groupBy("batch_id").count().collect()
    assert {r["batch_id"]: r["count"] for r in new} == {b: r["batch_rows"] for b, r in found.items() if r["applied"]}
    assert {r["applied"] for r in found.values()} == {True, False}


def test_merged_books_keep_one_link_per_author(spark):
    db = library(spark)
    again = rows(spark, "books", "book_id isbn title total_copies available_copies", [(20, "b 10", "Harbor Lights", 4, 3), (21, "-", "", 1, 1), (22, " ", "", 1, 1)])
    links = rows(spark, "book_authors", "book_id author_id author_role", [(20, 101, "Editor"), (20, 102, None)])
    loans = rows(spark, "loan_records", "transaction_id member_id book_id", [(600, 1, 20), (601, 1, 99)])
    db = db.replace(books=db["books"].unionByName(again), book_authors=db["book_authors"].unionByName(links), loan_records=db["loan_records"].unionByName(loans))
    tables = editions.merge_duplicate_books(db)
    assert [tuple(r) for r in tables.merged.collect()] == [(20, 10)]
    found = {r["book_id"]: tuple(r)[1:] for r in editions.edition_summary(tables).collect()}
    assert found[10] == (2, 6, 5, 3, 3, 0) and found[21] == (1, 1, 1, 0, 0, 0) and set(found) == {10, 11, 12, 13, 21, 22}
    assert {(r["author_id"], r["author_role"]) for r in tables.book_authors.where("book_id = 10").collect()} == {(100, "Primary Author"), (101, "Co-Author"), (102, None)}
    assert {r["book_id"] for r in tables.loan_records.where("transaction_id >= 600").collect()} == {10, 99}


def test_lookups_read_part_of_the_files(spark, tmp_path):
    out, root = str(tmp_path / "loans"), data_dir("sf0.01")
    written = maintenance.write_loans_for_lookups(spark, root, 64, out)
    assert_same(written.select("transaction_id", "member_id", "notes"), root, "SELECT transaction_id, member_id, notes FROM loan_records")
    files = [pq.read_table(os.path.join(out, f)) for f in os.listdir(out) if f.endswith(".parquet")]
    sizes = sorted(f.num_rows for f in files)
    assert len(files) == 64 and sizes[-1] < 2 * sum(sizes) / 64
    for c in ("member_id", "book_id", "transaction_date"):
        columns = [f[c].to_pylist() for f in files]
        values = {v for own in columns for v in own}
        read = sum(min(own) <= v <= max(own) for own in columns for v in values)
        assert read / len(values) < 32, c


def test_malformed_updates_are_refused(spark, odd):
    db = load_db(spark, odd)
    some = db["members"].where("status = 'Active'").select("member_id").limit(2).collect()
    changes = spark.createDataFrame([(some[0][0], "2031-02-30"), (some[1][0], "2031-02-20")], "member_id long, membership_end_date string")
    done = mutations.update_rows(db, "members", changes, None)
    assert [tuple(r) for r in done.rejected.collect()] == [(some[0][0], ["malformed:membership_end_date"])]


def test_amounts_beyond_their_column(spark):
    rows = spark.sql("SELECT id, CAST(amount AS DECIMAL(16,2)) amount FROM VALUES (1, 999999.99), (2, 1000000), (3, NULL) t(id, amount)")
    assert [r["id"] for r in too_large(rows, "id", "amount").collect()] == [2]
