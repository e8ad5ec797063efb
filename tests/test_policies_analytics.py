import pytest

from circulation.operators import analytics as an
from circulation.operators import desk
from circulation.operators import feed as fd
from circulation.operators import policies as po
from circulation.sources import load_db
from oracle import SNAPSHOT_DAY, assert_same, duck, on_snapshot_day

CASES = [
    ("tier_due_dates", po.tier_due_dates, po.TIER_DUE_DATES_SQL),
    ("borrowing_limits", po.borrowing_limits, po.BORROWING_LIMITS_SQL),
    ("reservation_queue", po.reservation_queue, po.RESERVATION_QUEUE_SQL),
    ("assess_fines", po.assess_fines, po.ASSESS_FINES_SQL),
    ("member_fine_totals", po.member_fine_totals, po.MEMBER_FINE_TOTALS_SQL),
    ("fines_and_fees_by_tier", po.fines_and_fees_by_tier, po.FINES_AND_FEES_BY_TIER_SQL),
    ("transaction_audit_trail", po.transaction_audit_trail, po.TRANSACTION_AUDIT_TRAIL_SQL),
    ("expire_reservations", lambda db: po.expire_reservations(db, SNAPSHOT_DAY).select("reservation_id", "status"), po.EXPIRE_RESERVATIONS_SQL),
    ("refresh_member_status", lambda db: po.refresh_member_status(db, SNAPSHOT_DAY).select("member_id", "status"), po.REFRESH_MEMBER_STATUS_SQL),
    ("usage_statistics_rollup", an.usage_statistics_rollup, an.USAGE_STATISTICS_ROLLUP_SQL),
    ("popular_authors", an.popular_authors, an.POPULAR_AUTHORS_SQL),
    ("member_activity", an.member_activity, an.MEMBER_ACTIVITY_SQL),
    ("due_and_hold_reminders", an.due_and_hold_reminders, an.DUE_AND_HOLD_REMINDERS_SQL),
    ("hold_pressure", an.hold_pressure, an.HOLD_PRESSURE_SQL),
    ("overdue_aging", an.overdue_aging, an.OVERDUE_AGING_SQL),
    ("staff_desk_activity", an.staff_desk_activity, an.STAFF_DESK_ACTIVITY_SQL),
    ("merge_feed_into_loans", lambda db: fd.merge_feed_into_loans(db["stock_feed"]), fd.MERGE_FEED_INTO_LOANS_SQL),
    ("reconcile_feed_with_loans", lambda db: fd.reconcile_feed_with_loans(db["stock_feed"], db["loan_records"]), fd.RECONCILE_FEED_WITH_LOANS_SQL),
    ("late_feed_events", lambda db: fd.late_feed_events(db["stock_feed"]), fd.LATE_FEED_EVENTS_SQL),
    (
        "resolve_desk_requests",
        lambda db: desk.resolve_desk_requests(db).select("request_id", "member_id", "book_id", "staff_id", "action", "valid"),
        desk.RESOLVE_DESK_REQUESTS_SQL,
    ),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, name, build, sql):
    root = request.getfixturevalue(scale)
    assert_same(on_snapshot_day(build)(load_db(spark, root)), root, sql)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_distinct_borrowers_within_five_percent(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = {(r[0], r[1]): r[2] for r in an.approx_distinct_borrowers_by_month(load_db(spark, root)).collect()}
    con = duck(root)
    want = {(r[0], r[1]): r[2] for r in con.execute(an.APPROX_DISTINCT_BORROWERS_BY_MONTH_EXACT_SQL).fetchall()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_return_delay_quantiles_within_rank_error(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = {r["category_id"]: r for r in an.approx_return_delay_quantiles(load_db(spark, root)).collect()}
    con = duck(root)
    delays = {}
    for cat, d in con.execute(an.RETURN_DELAYS_SQL).fetchall():
        delays.setdefault(cat, []).append(d)
    assert set(got) == set(delays)
    for cat, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[cat][col]
            lo = sum(1 for x in ds if x < v)
            hi = sum(1 for x in ds if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
