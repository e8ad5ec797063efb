import os
import tempfile

from circulation.schema import SPECS, spec
from circulation.sources import load_db, scan_table
from circulation.sources.tables import Db


def test_every_table_scans_with_its_declared_schema(spark, odd):
    for name in SPECS:
        df = scan_table(spark, odd, name)
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(c.name, c.dtype) for c in spec(name).columns]


def test_scan_keeps_every_stored_row(spark, odd):
    import pyarrow.parquet as pq

    n = pq.ParquetFile(os.path.join(odd, "loan_records.parquet")).metadata.num_rows
    assert scan_table(spark, odd, "loan_records").count() == n


def test_db_is_lazy_and_replace_makes_a_new_mapping(spark, sf001):
    db = load_db(spark, sf001)
    assert "books" in list(db)
    books = db["books"]
    other = db.replace(books=books.limit(1))
    assert other["books"].count() == 1 and db["books"].count() == books.count()


def test_a_table_folder_works_as_well_as_a_file(spark, sf001):
    tmp = tempfile.mkdtemp(prefix="sources-")
    scan_table(spark, sf001, "books").write.parquet(os.path.join(tmp, "books.parquet"))
    assert Db(spark, tmp)["books"].count() == scan_table(spark, sf001, "books").count()
