import os
import tempfile

from pyspark.sql import functions as F

from circulation.operators import policies as po
from circulation.plans.nightly import nightly_circulation_refresh
from circulation.sources import load_db
from oracle import SNAPSHOT_DAY, duck


def test_nightly_writes_consistent_tables(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="nightly-"), "run")
    summary = {r["table_name"]: r for r in nightly_circulation_refresh(spark, odd, SNAPSHOT_DAY, out).collect()}
    assert set(summary) == {"reservations", "members", "loan_records"}
    db = load_db(spark, odd)
    for t in summary:
        assert summary[t]["rows_written"] == db[t].count()
    members = spark.read.parquet(os.path.join(out, "members"))
    totals = po.member_fine_totals(db, SNAPSHOT_DAY).select("member_id", F.col("total_fines").cast("decimal(8,2)").alias("t"))
    assert members.join(totals, "member_id").where(~F.col("total_fines").eqNullSafe(F.col("t"))).count() == 0
    holds = spark.read.parquet(os.path.join(out, "reservations"))
    con = duck(odd)
    lapsed = con.execute(
        "SELECT count(*) FROM reservations WHERE lower(status) = 'active' AND expiry_date < DATE '2024-03-01'"
    ).fetchone()[0]
    assert lapsed > 0
    assert holds.where((F.lower("status") == "active") & (F.col("expiry_date") < F.lit("2024-03-01").cast("date"))).count() == 0
    assert summary["reservations"]["rows_changed"] == con.execute(
        "SELECT count(DISTINCT reservation_id) FROM reservations WHERE lower(status) = 'active' AND expiry_date < DATE '2024-03-01'"
        " AND status <> 'Expired'"
    ).fetchone()[0]
    loans = spark.read.parquet(os.path.join(out, "loan_records"))
    fines = po.assess_fines(db)
    joined = loans.join(fines.withColumnRenamed("fine_amount", "f"), "transaction_id")
    assert joined.where(~F.col("fine_amount").eqNullSafe(F.col("f").cast("decimal(8,2)"))).count() == 0
