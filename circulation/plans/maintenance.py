"""Table maintenance jobs: typed scans, deduplication, clustered layout,
archiving of closed loans, and ad-hoc SQL over tables and views."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from circulation.functions.clock import today
from circulation.functions.loans import as_date
from circulation.operators import reports as r
from circulation.operators import search_index
from circulation.runtime import run_dir
from circulation.schema import SCHEMA_TABLES, spec
from circulation.sources import load_db, scan_table as scan


def scan_table(spark: SparkSession, root: str, table: str = "loan_records") -> DataFrame:
    """Every stored row of a table with exactly its declared columns and types."""
    return scan(spark, root, table)


def deduplicate_loan_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the loan table without exact repeated rows (rows differing in any
    column, nulls compared equal, stay separate) and return it as written."""
    out = out or os.path.join(run_dir(spark, "deduplicate_loan_records"), "loan_records")
    scan(spark, root, "loan_records").distinct().write.parquet(out)
    return spark.read.parquet(out)


def write_clustered(df: DataFrame, path: str, cluster_by: str, sort_by: list[str]) -> None:
    """Write `df` range-partitioned on `cluster_by`, so each file covers its
    own key range, and sorted by `sort_by` within each file: lookups by key
    read few files and skip row groups by their min/max statistics."""
    df.repartitionByRange(cluster_by).sortWithinPartitions(*sort_by).write.parquet(path)


def write_clustered_loans(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite the loan table, repeated rows included, clustered by member and
    loan date for member lookups; return the rows as written."""
    out = out or os.path.join(run_dir(spark, "write_clustered_loans"), "loan_records")
    write_clustered(scan(spark, root, "loan_records"), out, "member_id", ["member_id", "transaction_date", "transaction_id"])
    return spark.read.parquet(out)


def write_for_lookups(df: DataFrame, path: str, columns: list[str], files: int) -> None:
    """Write `df` so that a lookup by any one of `columns` reads only part of the files.

    All files are dealt out to ranges of the first column, those of each range
    to ranges of the second, and so on, by approximate quantiles; with 64 files
    and three columns that makes 4 x 4 x 4. Rows of one frequent value may lie
    in several ranges, so files stay about equally large. The rows are
    shuffled once; only the bounds, fewer than `files`, pass through the driver.
    """
    names, spread = df.columns, F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20)) / (1 << 20)

    def value(c: str) -> Column:
        number = F.unix_date(c) if df.schema[c].dataType == DateType() else F.col(c)
        return F.coalesce(number.cast("double") + spread, F.lit(float("-inf")))

    placed, shares = df.withColumn("_file", F.lit(0)), {0: files}
    for i, c in enumerate(columns):
        starts = {}
        for first, n in shares.items():
            ranges = max(1, round(n ** (1 / (len(columns) - i))))
            starts[first] = [j * n // ranges for j in range(ranges)] if i < len(columns) - 1 else list(range(n))
        cuts = sorted({j / shares[first] for first, own in starts.items() for j in own})
        found = {r._file: dict(zip(cuts, r.at, strict=True)) for r in placed.groupBy("_file").agg(F.percentile_approx(value(c), cuts, 10_000).alias("at")).collect()}
        bounds = [(first, [first + j for j in starts[first]], [at[j / shares[first]] for j in starts[first][1:]]) for first, at in found.items()]
        ranged = df.sparkSession.createDataFrame(bounds, "_file int, _starts array<int>, _bounds array<double>")
        placed = placed.join(F.broadcast(ranged), "_file").withColumn("_value", value(c))
        placed = placed.select(*names, F.element_at("_starts", 1 + F.size(F.filter("_bounds", lambda b: b <= F.col("_value")))).alias("_file"))
        shares = {first + j: k - j for first, own in starts.items() for j, k in zip(own, [*own[1:], shares[first]], strict=True)}
    placed.repartitionById(files, "_file").sortWithinPartitions(*columns).select(*names).write.parquet(path)


def write_loans_for_lookups(spark: SparkSession, root: str, files: int = 64, out: str | None = None) -> DataFrame:
    """Rewrite the loan table, repeated rows included, so that lookups by member,
    by book and by loan date each read only part of its files; return the rows as written."""
    out = out or os.path.join(run_dir(spark, "write_loans_for_lookups"), "loan_records")
    write_for_lookups(scan(spark, root, "loan_records"), out, ["member_id", "book_id", "transaction_date"], files)
    return spark.read.schema(spec("loan_records").struct).parquet(out)


def archive_closed_loans(spark: SparkSession, root: str, cutoff=dt.date(2023, 3, 1), out: str | None = None) -> DataFrame:
    """Move loans returned before `cutoff` (any type) into an archive
    partitioned by loan month and keep the rest in a live table; each unique
    loan lands in exactly one. Returns `transaction_id, archived,
    archive_month` read back from the two written tables."""
    out = out or run_dir(spark, "archive_closed_loans")
    loans = scan(spark, root, "loan_records").dropDuplicates(["transaction_id"])
    closed = F.col("return_date").isNotNull() & (F.col("return_date") < as_date(cutoff))
    flagged = loans.withColumn("_archived", F.coalesce(closed, F.lit(False)))
    archive, live = os.path.join(out, "archive"), os.path.join(out, "live")
    # Range-partitioning by (month, id) gives each task a contiguous slice of
    # months, so it writes files for one or two months instead of one file
    # per month it happens to hold, and a busy month is split across tasks.
    (
        flagged.where("_archived")
        .drop("_archived")
        .withColumn("archive_month", F.trunc("transaction_date", "month"))
        .repartitionByRange("archive_month", "transaction_id")
        .write.partitionBy("archive_month")
        .parquet(archive)
    )
    flagged.where(~F.col("_archived")).drop("_archived").write.parquet(live)
    a = spark.read.parquet(archive).select("transaction_id", F.lit(True).alias("archived"), F.col("archive_month").cast("date"))
    lv = spark.read.parquet(live).select("transaction_id", F.lit(False).alias("archived"), F.lit(None).cast("date").alias("archive_month"))
    return a.unionByName(lv)


def catalog_search_index(spark: SparkSession, root: str, files: int | None = None, out: str | None = None) -> DataFrame:
    """Write the word index of the catalog, sorted by word into `files` files
    (by default as many as a shuffle has parts), so that a search reads only
    the parts that may hold its words."""
    out = out or run_dir(spark, "catalog_search_index")
    counted, index = os.path.join(out, "counted"), os.path.join(out, "index")
    search_index.catalog_search_index(load_db(spark, root)).write.parquet(counted)
    ranked = search_index.with_rarity(spark.read.parquet(counted))
    order = ["word", "book_id"]
    dealt = ranked.repartitionByRange(files, *order) if files else ranked.repartitionByRange(*order)
    dealt.sortWithinPartitions(*order).select("word", "book_id", "in_title", "in_authors", "books_with_word").write.option("parquet.block.size", 8 << 20).parquet(index)
    return spark.read.parquet(index)


VIEWS = {
    "currently_borrowed_books": r.currently_borrowed_books,
    "book_catalog": r.book_catalog,
    "fines_due": r.fines_due,
}


def register_views(spark: SparkSession, root: str, as_of=None) -> None:
    """Register the ten tables and the three published views as temp views."""
    as_of = as_of or today()
    db = load_db(spark, root)
    for t in SCHEMA_TABLES:
        db[t.name].createOrReplaceTempView(t.name)
    r.currently_borrowed_books(db, as_of).createOrReplaceTempView("currently_borrowed_books")
    r.book_catalog(db).createOrReplaceTempView("book_catalog")
    r.fines_due(db, as_of).createOrReplaceTempView("fines_due")


FINES_BY_MEMBER_SQL = """
SELECT member_number, count(*) AS open_loans, sum(fine_due) AS fines_due, max(fine_due) AS largest_fine
FROM fines_due
GROUP BY member_number
"""


def query_views(spark: SparkSession, root: str, sql: str = FINES_BY_MEMBER_SQL, as_of=None) -> DataFrame:
    """Run a user's SQL over the named tables and the published views."""
    register_views(spark, root, as_of)
    return spark.sql(sql)


SCAN_LOAN_RECORDS_SQL = "SELECT * FROM loan_records"

DEDUPLICATE_LOAN_RECORDS_SQL = "SELECT DISTINCT * FROM loan_records"

WRITE_CLUSTERED_LOANS_SQL = "SELECT * FROM loan_records"

WRITE_LOANS_FOR_LOOKUPS_SQL = "SELECT * FROM loan_records"

ARCHIVE_CLOSED_LOANS_SQL = """
WITH l AS (SELECT DISTINCT transaction_id, transaction_date, return_date FROM loan_records)
SELECT transaction_id, coalesce(return_date < DATE '2023-03-01', false) AS archived,
       CASE WHEN return_date < DATE '2023-03-01' THEN date_trunc('month', transaction_date)::DATE END AS archive_month
FROM l
"""
