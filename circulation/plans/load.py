"""Fresh load of the ten schema tables into validated, typed tables.

Each table is read with its declared schema, reduced to distinct rows and
written once. One integrity audit over the reduced tables names every violating key; a
row is rejected when its key is named, or when a non-null reference points
to a parent that is missing or was itself rejected. Tables are loaded
parents first, and each accepted table is written before its children are
checked against it, which also cuts the lineage between levels.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation.operators.integrity import integrity_audit
from circulation.operators.mutations import in_declared_spelling
from circulation.runtime import run_dir, small_tasks
from circulation.schema import SCHEMA_TABLES
from circulation.sources import scan_table
from circulation.sources.tables import Db


def load_library_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write accepted and rejected rows per table under `out` and return
    `table_name, accepted_rows, rejected_rows`."""
    out = out or run_dir(spark, "load_library_dataset")
    with small_tasks(scan_table(spark, root, "loan_records")):
        # Each table is deduplicated once and written; the audit and the
        # per-table pass both read the written copy (one shuffle per table, and
        # a lineage cut that survives losing executors).
        reduced = {}
        for t in SCHEMA_TABLES:
            path = os.path.join(out, "distinct", t.name)
            scan_table(spark, root, t.name).distinct().write.parquet(path)
            reduced[t.name] = spark.read.schema(t.struct).parquet(path)
        vpath = os.path.join(out, "violations")
        integrity_audit(Db(spark, None, reduced)).write.parquet(vpath)
        reasons = (
            spark.read.parquet(vpath)
            .groupBy("table_name", "row_key")
            .agg(F.array_sort(F.collect_set("rule")).alias("_audit"))
        )
        accepted: dict[str, DataFrame] = {}
        summary = []
        for s in SCHEMA_TABLES:
            mine = reasons.where(F.col("table_name") == s.name).select(F.col("row_key").alias("_rk"), "_audit")
            rows = reduced[s.name].withColumn("_key", s.row_key())
            rows = rows.join(mine, rows["_key"].eqNullSafe(mine["_rk"]), "left").drop("_rk")
            flags = []
            for fk in s.foreign_keys:
                # Accepted parent keys are unique: the audit rejects every repeated key.
                ok = accepted[fk.parent].select(F.col(fk.parent_column).alias(f"_p_{fk.column}"))
                ok = ok.withColumn(f"_ok_{fk.column}", F.lit(True))
                rows = rows.join(ok, F.col(fk.column) == F.col(f"_p_{fk.column}"), "left").drop(f"_p_{fk.column}")
                flags.append(
                    F.when(F.col(fk.column).isNotNull() & F.col(f"_ok_{fk.column}").isNull(), F.lit(f"parent:{fk.column}"))
                )
            why = F.concat(
                F.coalesce(F.col("_audit"), F.array().cast("array<string>")),
                F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>"),
            )
            # Both outputs come from one validated pass, kept until both are written.
            rows = rows.withColumn("reasons", why).select(*s.names, "reasons").persist(StorageLevel.MEMORY_AND_DISK)
            apath = os.path.join(out, "accepted", s.name)
            rpath = os.path.join(out, "rejected", s.name)
            in_declared_spelling(rows.where(F.size("reasons") == 0).select(*s.names), s.name).write.parquet(apath)
            rows.where(F.size("reasons") > 0).write.parquet(rpath)
            rows.unpersist()
            accepted[s.name] = spark.read.parquet(apath)
            summary.append((s.name, apath, rpath))
    labelled = spark.createDataFrame([(t, None) for t, _, _ in summary], "table_name string, ok boolean")
    for t, a, r in summary:
        labelled = labelled.unionByName(spark.read.parquet(a).select(F.lit(t).alias("table_name"), F.lit(True).alias("ok")))
        labelled = labelled.unionByName(spark.read.parquet(r).select(F.lit(t).alias("table_name"), F.lit(False).alias("ok")))
    return labelled.groupBy("table_name").agg(
        F.count(F.when(F.col("ok"), F.lit(1))).alias("accepted_rows"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("rejected_rows"),
    )
