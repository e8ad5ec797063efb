"""The nightly circulation batch.

Expires lapsed holds and ended memberships, assesses fines on returned
loans, recomputes each member's fine total, and writes the three updated
tables as new versions. Fine totals are computed from the refreshed member
table, and everything is derived from the same input snapshot, so a re-run
for the same day writes the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation.functions.clock import today
from circulation.operators import policies as po
from circulation.runtime import run_dir
from circulation.sources import load_db


def nightly_circulation_refresh(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Write `reservations`, `members` and `loan_records` under `out`; return
    `table_name, rows_written, rows_changed` per written table."""
    as_of = as_of or today()
    out = out or run_dir(spark, "nightly_circulation_refresh")
    db = load_db(spark, root)
    # Fines on returned loans feed both the loan table and member totals:
    # computed once and written, then read by both.
    assessed_path = os.path.join(out, "assessed_fines")
    po.assessed_fine_rows(db).write.parquet(assessed_path)
    assessed = spark.read.parquet(assessed_path)
    holds = po.expire_reservations(db, as_of)
    members = po.refresh_member_status(db, as_of)
    totals = po.member_fine_totals(db, as_of, assessed)
    members = po.members_with_fine_totals(db.replace(members=members), totals=totals)
    po.too_large(assessed, "transaction_id", "fine_amount").write.parquet(os.path.join(out, "fines_too_large"))
    po.too_large(totals, "member_id", "total_fines").write.parquet(os.path.join(out, "totals_too_large"))
    loans = po.loans_with_assessed_fines(db, assessed)
    written = {"reservations": holds, "members": members, "loan_records": loans}
    # The key of each table, and the columns that this batch sets.
    updated = {
        "reservations": ("reservation_id", "status"),
        "members": ("member_id", "status", "total_fines"),
        "loan_records": ("transaction_id", "fine_amount"),
    }
    for name, df in written.items():
        df.write.parquet(os.path.join(out, name))
    parts = []
    for name, (key, *columns) in updated.items():
        new = spark.read.parquet(os.path.join(out, name))
        # Exact repeated input rows are compared once per key.
        n, o = (df.select(key, F.struct(*columns).alias(side)).dropDuplicates([key]) for df, side in ((new, "new"), (db[name], "old")))
        changed = n.join(o, key).where(~F.col("new").eqNullSafe(F.col("old"))).count()
        parts.append((name, new.count(), changed))
    return spark.createDataFrame(parts, "table_name string, rows_written long, rows_changed long")
