from pyspark.sql import functions as F

from shelfwise.operators import cleaning, features
from tests import helpers as h

CUTOFF = "2025-10-01 00:00:00"


def _lines(spark, rows):
    products = cleaning.clean_products(h.simple_catalogue(spark))
    return cleaning.clean_order_lines(h.lines(spark, rows), products), products


def test_label_window_boundaries(spark):
    rows = [
        h.line("O1", "C1", "2025-10-01 00:00:00", "PRD-1"),  # at the cutoff: history
        h.line("O2", "C2", "2025-09-01 00:00:00", "PRD-1"),
        h.line("O3", "C2", "2025-12-30 00:00:00", "PRD-1"),  # cutoff + 90 days: outcome
        h.line("O4", "C3", "2025-09-01 00:00:00", "PRD-1"),
        h.line("O5", "C3", "2025-12-30 00:00:01", "PRD-1"),  # one second later: neither
        h.line("O6", "C4", "2025-11-01 00:00:00", "PRD-1"),  # only later orders: not eligible
    ]
    lines, _ = _lines(spark, rows)
    labels = {r["customer_id"]: r["churn_90d"] for r in features.churn_labels(lines, CUTOFF).collect()}
    assert labels == {"C1": 1, "C2": 0, "C3": 1}


def test_returned_order_only_defaults(spark):
    rows = [h.line("O1", "C1", "2025-09-01 10:00:00", p, status="Returned") for p in ("PRD-1", "PRD-2", "PRD-3")]
    lines, products = _lines(spark, rows)
    customers = cleaning.clean_customers(h.simple_customers(spark))
    f = features.customer_features(lines, customers, products, CUTOFF).first()
    assert f["return_rate"] == 3.0 and f["frequency"] == 1 and f["total_net_spend"] == 0.0
    assert f["recency_days"] == float(f["tenure_days"]) == 639.0
    assert f["total_items"] == 1 and f["avg_items_per_order"] == 1.0 and f["gross_margin_ratio"] == 0.0
    assert f["distinct_categories"] == 2 and f["churn_90d"] == 1


def test_preferences_ties_go_to_smallest(spark):
    rows = [
        h.line("O1", "C1", "2025-09-01 10:00:00", "PRD-1", channel="Web"),
        h.line("O2", "C1", "2025-09-02 10:00:00", "PRD-1", channel="In-Store", payment=None),
        h.line("O3", "C2", "2025-09-02 10:00:00", "PRD-1", channel=None, payment=None),
    ]
    lines, _ = _lines(spark, rows)
    prefs = {r["customer_id"]: r for r in features.customer_preferences(lines, CUTOFF).collect()}
    assert prefs["C1"]["primary_channel"] == "In-Store" and prefs["C1"]["primary_payment"] == "Credit Card"
    assert prefs["C2"]["primary_channel"] == "Web" and prefs["C2"]["primary_payment"] == "Credit Card"


def test_velocity_and_spend(spark):
    rows = [
        h.line("O1", "C1", "2025-09-01 00:00:00", "PRD-1", price="10.00"),  # 30 days before cutoff
        h.line("O1", "C1", "2025-09-01 00:00:00", "PRD-2", price="30.00", qty=2),
        h.line("O2", "C1", "2025-07-03 00:00:00", "PRD-1", price="10.00"),  # exactly 90 days before
        h.line("O3", "C1", "2025-07-02 23:59:59", "PRD-1", price="10.00"),
    ]
    lines, _ = _lines(spark, rows)
    v = features.customer_velocity_features(lines, CUTOFF).first()
    assert (v["orders_last_30d"], v["orders_last_90d"]) == (1, 2)
    assert abs(v["order_velocity_ratio"] - 1 / (2 / 3 + 0.1)) < 1e-12
    s = features.customer_spend_features(lines, CUTOFF).first()
    assert s["frequency"] == 3 and s["total_net_spend"] == 90.0 and s["max_order_value"] == 60.0
    assert s["avg_order_value"] == 22.5 and s["total_items"] == 5 and s["avg_items_per_order"] == 1.25


def test_lines_after_cutoff_change_no_feature(spark):
    base = [
        h.line("O1", "C1", "2025-09-01 10:00:00", "PRD-1", price="10.00"),
        h.line("O2", "C2", "2025-08-01 10:00:00", "PRD-2", price="25.00", status="Returned"),
    ]
    later = [
        h.line("O8", "C1", "2025-10-01 00:00:01", "PRD-3", price="99.00"),
        h.line("O9", "C2", "2026-03-01 10:00:00", "PRD-3", price="99.00", status="Cancelled"),
    ]
    customers = cleaning.clean_customers(h.simple_customers(spark))
    cols = [c for c in features.FEATURE_COLUMNS if c != features.LABEL]
    a_lines, products = _lines(spark, base)
    b_lines, _ = _lines(spark, base + later)
    a = features.customer_features(a_lines, customers, products, CUTOFF).select(*cols)
    b = features.customer_features(b_lines, customers, products, CUTOFF).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_activity_serves_every_cutoff(spark):
    """Features from stored sums equal those from the lines, also around midnight and for split orders."""
    statuses, channels = ["Completed", "Returned", "Completed", "Cancelled"], ["Web", "In-Store", None]
    times = ["2025-07-01 00:00:00", "2025-07-01 00:00:01", "2025-06-30 23:59:59", "2025-09-29 00:00:00", "2025-09-29 00:00:01",
             "2025-06-01 00:00:00", "2025-05-31 23:59:59", "2025-04-02 00:00:00", "2025-03-15 12:00:00"]
    rows = [
        h.line(f"O{i // 2}", f"C{i % 5}", times[i * 7 % 9], f"PRD-{i % 4}", qty=1 + i % 3, price=f"{i + 1}.37", disc="0.1500",
               status=statuses[i % 4], channel=channels[i % 3], payment=[None, "PayPal", "Gift Card"][i * 5 % 3])
        for i in range(60)
    ]
    lines, products = _lines(spark, rows)
    customers = cleaning.clean_customers(h.simple_customers(spark))
    activity = features.daily_activity(lines, products)
    for day in ("2025-04-01", "2025-07-01"):
        found = features.features_at(activity, customers, day)
        expected = features.customer_features(lines, customers, products, f"{day} 00:00:00")
        assert found.dtypes == expected.dtypes
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
        assert found.count() > 0


def test_check_features_flags(spark):
    rows = [h.line("O1", "C1", "2025-09-01 10:00:00", "PRD-1")]
    lines, products = _lines(spark, rows)
    customers = cleaning.clean_customers(h.simple_customers(spark))
    checks = {r["check"]: r for r in features.check_features(features.customer_features(lines, customers, products, CUTOFF)).collect()}
    assert checks["label_binary"]["passed"] and checks["churned"]["violations"] == 1
    assert checks["churn_rate_band"]["violations"] == 1 and not checks["churn_rate_band"]["passed"]
    assert checks["retained"]["violations"] == 0 and checks["retained"]["passed"]
    assert F is not None
