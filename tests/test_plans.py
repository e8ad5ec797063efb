import pytest

from circulation.operators import analytics as an
from circulation.operators import integrity as ic
from circulation.operators import inventory as inv
from circulation.operators import policies as po
from circulation.operators import reports as rp
from circulation.sources import load_db

FACT_QUERIES = {
    "fines_due": rp.fines_due,
    "currently_borrowed_books": rp.currently_borrowed_books,
    "fines_all_transactions": rp.fines_all_transactions,
    "book_catalog": rp.book_catalog,
    "most_popular_books": rp.most_popular_books,
    "members_with_overdue_books": rp.members_with_overdue_books,
    "check_foreign_keys": ic.check_foreign_keys,
    "check_primary_key": ic.check_primary_key,
    "integrity_audit": ic.integrity_audit,
    "apply_borrows": inv.apply_borrows,
    "replay_inventory": inv.replay_inventory,
    "tier_due_dates": po.tier_due_dates,
    "member_fine_totals": po.member_fine_totals,
    "transaction_audit_trail": po.transaction_audit_trail,
    "usage_statistics_rollup": an.usage_statistics_rollup,
    "member_activity": an.member_activity,
    "approx_distinct_borrowers_by_month": an.approx_distinct_borrowers_by_month,
    "approx_return_delay_quantiles": an.approx_return_delay_quantiles,
}


def plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(FACT_QUERIES))
def test_no_cartesian_product_or_single_partition_window(spark, sf001, capsys, name):
    text = plan(FACT_QUERIES[name](load_db(spark, sf001)), capsys)
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "SinglePartition" not in text


def test_open_loan_filter_reaches_the_scan_and_notes_are_pruned(spark, sf001, capsys):
    text = plan(rp.fines_due(load_db(spark, sf001)), capsys)
    scans = [block for block in text.split("\n\n") if "Scan parquet" in block and "loan_records" in block]
    assert scans
    assert "IsNull(return_date)" in scans[0]
    assert "notes" not in scans[0]


def test_lookup_tables_are_broadcast_and_facts_are_not(spark, sf001, capsys):
    text = plan(rp.fines_due(load_db(spark, sf001)), capsys)
    assert "BroadcastExchange" in text
    broadcast_inputs = [b for b in text.split("\n\n") if "BroadcastExchange" in b.split("\n")[0]]
    assert all("transaction_id" not in b for b in broadcast_inputs)
