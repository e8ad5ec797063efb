import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from circulation import runtime
from circulation.operators import feed as fd
from circulation.plans import feed as feed_jobs
from circulation.plans import integrity, load
from circulation.sources import load_db


def test_merge_is_idempotent_and_incremental(spark, sf001):
    feed = load_db(spark, sf001)["stock_feed"]
    once = fd.merge_feed_into_loans(feed)
    twice = fd.merge_feed_into_loans(feed, once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    # Merging the feed in two halves by seq equals merging it at once.
    cut = feed.selectExpr("percentile_approx(seq, 0.5)").first()[0]
    first = fd.merge_feed_into_loans(feed.where(F.col("seq") <= cut))
    both = fd.merge_feed_into_loans(feed.where(F.col("seq") > cut), first)
    assert both.exceptAll(once).count() == 0 and once.exceptAll(both).count() == 0


def test_merge_job_writes_state_and_resumes(spark, sf001):
    out = tempfile.mkdtemp(prefix="merge-")
    a = feed_jobs.merge_feed_into_loans(spark, sf001, state_out=os.path.join(out, "v1"))
    b = feed_jobs.merge_feed_into_loans(spark, sf001, state_in=os.path.join(out, "v1"), state_out=os.path.join(out, "v2"))
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_audit_job_writes_violations_and_counts(spark, odd):
    out = tempfile.mkdtemp(prefix="audit-")
    v = integrity.integrity_audit(spark, odd, out=os.path.join(out, "run"))
    counts = spark.read.parquet(os.path.join(out, "run", "violation_counts"))
    assert counts.agg(F.sum("violations")).first()[0] == v.count() > 0


def test_late_events_are_found_in_more_chunks_the_longer_the_feed(spark, monkeypatch):
    """Made-up events, some delivered twice and some without a time."""
    monkeypatch.setattr(runtime, "TASK_ROWS", 20)
    rnd = random.Random(1)
    events = [(i, i, 1, rnd.choice([None, *range(i, i + 60)])) for i in range(600)]
    feed = spark.createDataFrame(events + events[::7], "seq long, transaction_id long, book_id long, at long").withColumn("event_time", F.timestamp_seconds("at"))
    want, latest = {}, -1
    for seq, _, _, at in events:
        if at is not None:
            if at < latest:
                want[seq] = float(latest - at)
            latest = max(latest, at)
    late = fd.late_feed_events(feed)
    assert late.rdd.getNumPartitions() > 30
    assert sorted((r.seq, r.lateness_seconds) for r in late.collect()) == sorted(want.items())


@pytest.mark.parametrize("job", [integrity.integrity_audit, load.load_library_dataset])
def test_tasks_of_an_audit_do_not_grow_with_the_tables(spark, sf001, monkeypatch, job):
    monkeypatch.setattr(runtime, "TASK_ROWS", 10)
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"]
    module, seen = (integrity.ic if job is integrity.integrity_audit else load), []
    audit = module.integrity_audit

    def watched(db):
        seen.append([spark.conf.get(n, None) for n in names])
        return audit(db)

    monkeypatch.setattr(module, "integrity_audit", watched)
    before = [spark.conf.get(n, None) for n in names]
    job(spark, sf001)
    assert seen == [["16m", "4m", str(-(-load_db(spark, sf001)["loan_records"].count() // 10))]]
    assert [spark.conf.get(n, None) for n in names] == before
