import os
import tempfile

from pyspark.sql import functions as F

from circulation.operators import inventory as inv
from circulation.plans import streams
from circulation.sources import load_db, scan_table
from circulation.streaming import availability, daily, ingest
from conftest import data_dir


def _stage(spark, tmp, table, df, parts):
    """Write `parts` (a list of row filters) as separate files of one table folder."""
    folder = os.path.join(tmp, f"{table}.parquet")
    for i, cond in enumerate(parts):
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_stream_availability_equals_batch_replay_across_restart(spark):
    src = data_dir("sf0.001")
    tmp = tempfile.mkdtemp(prefix="stream-test-")
    scan_table(spark, src, "books").write.parquet(os.path.join(tmp, "books.parquet"))
    feed = scan_table(spark, src, "stock_feed")
    cuts = feed.selectExpr("percentile_approx(seq, array(0.33, 0.66))").first()[0]
    _stage(spark, tmp, "stock_feed", feed, [F.col("seq") <= cuts[0], (F.col("seq") > cuts[0]) & (F.col("seq") <= cuts[1])])
    out = os.path.join(tmp, "run")
    first = streams.stream_availability(spark, tmp, out=out, max_files_per_trigger=1).collect()
    assert first
    # More events arrive, including a redelivered copy of early ones.
    _stage(spark, tmp, "stock_feed", feed, [F.col("seq") > cuts[1], F.col("seq") <= cuts[0]])
    got = {r["book_id"]: (r["available_copies"], r["last_seq"]) for r in streams.stream_availability(spark, tmp, out=out, max_files_per_trigger=1).collect()}
    db = load_db(spark, src)
    want = {r["book_id"]: r["available_copies"] for r in inv.replay_inventory(db).collect()}
    last = {r["book_id"]: r["m"] for r in feed.groupBy("book_id").agg(F.max("seq").alias("m")).collect()}
    expected = {b: (want[b], last[b]) for b in last if b in want}
    assert got == expected
    skipped = availability.skipped_events(spark, os.path.join(out, "output"))
    assert skipped.where("kind = 'redelivered' OR kind = 'stale'").count() > 0
    batches = skipped.select("batch_id").distinct().count()
    assert batches >= 1


def test_daily_counts_and_ingest_count_redeliveries_once(spark):
    src = data_dir("sf0.001")
    tmp = tempfile.mkdtemp(prefix="stream-test-")
    for t in ("members", "books", "staff"):
        scan_table(spark, src, t).write.parquet(os.path.join(tmp, f"{t}.parquet"))
    feed = scan_table(spark, src, "stock_feed")
    loans = scan_table(spark, src, "loan_records")
    _stage(spark, tmp, "stock_feed", feed, [F.col("seq") % 2 == 0, F.col("seq") % 2 == 1, F.col("seq") % 3 == 0])
    _stage(spark, tmp, "loan_records", loans, [F.col("transaction_id") % 2 == 0, F.col("transaction_id") % 2 == 1])
    out_d, out_i = os.path.join(tmp, "daily"), os.path.join(tmp, "ingest")
    streams.stream_daily_circulation(spark, tmp, out=out_d, max_files_per_trigger=1)
    streams.ingest_loan_stream(spark, tmp, out=out_i, max_files_per_trigger=1)
    # A late file redelivers loans that were already ingested; a restart picks it up.
    _stage(spark, tmp, "loan_records", loans, [F.col("transaction_id") % 5 == 0])
    counts = streams.stream_daily_circulation(spark, tmp, out=out_d, max_files_per_trigger=1)
    outcomes = streams.ingest_loan_stream(spark, tmp, out=out_i, max_files_per_trigger=1)
    want = {
        (r["day"], r["op"]): r["n"]
        for r in feed.groupBy(F.to_date("event_time").alias("day"), "op").agg(F.countDistinct("seq").alias("n")).collect()
    }
    assert {(r["day"], r["op"]): r["events"] for r in counts.collect()} == want
    assert outcomes.count() == loans.select("transaction_id").distinct().count()
    assert outcomes.select("transaction_id").distinct().count() == outcomes.count()
    rejected = {r["transaction_id"] for r in outcomes.where("NOT accepted").collect()}
    bad = loans.where(~F.lower("transaction_type").isin("borrow", "return", "renew"))
    assert {r["transaction_id"] for r in bad.select("transaction_id").collect()} <= rejected


def test_a_file_uri_gives_the_same_result(spark, sf001, tmp_path):
    from circulation.plans import streams

    plain = streams.stream_daily_circulation(spark, sf001, out=str(tmp_path / "plain"))
    uri = streams.stream_daily_circulation(spark, f"file://{sf001}", out=f"file://{tmp_path}/uri")
    assert plain.count() > 0 and sorted(map(str, plain.collect())) == sorted(map(str, uri.collect()))
