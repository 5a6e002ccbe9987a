import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.operators import analytics as an
from shelfwise.operators import cleaning, measures, warehouse
from tests import helpers as h


def _model(spark, rows, customers=None, products=None):
    products = cleaning.clean_products(products or h.simple_catalogue(spark))
    customers = cleaning.clean_customers(customers or h.simple_customers(spark))
    lines = cleaning.clean_order_lines(h.lines(spark, rows), products)
    d_cust = warehouse.dim_customer(customers, dt.datetime(2025, 1, 1))
    d_prod = warehouse.dim_product(products, dt.datetime(2025, 1, 1))
    d_chan = warehouse.dim_channel(spark)
    orders = warehouse.fact_orders(lines, d_cust, d_chan)
    items = warehouse.fact_order_items(lines, d_cust, d_prod, d_chan, orders)
    return lines, orders, items, d_cust, d_prod


def test_executive_kpis_growth_and_rates(spark):
    rows = [
        h.line("A1", "C1", "2024-05-01 10:00:00", "PRD-1", price="100.00"),
        h.line("A2", "C2", "2024-06-01 10:00:00", "PRD-1", price="50.00", status="Returned"),
        h.line("B1", "C1", "2025-05-01 10:00:00", "PRD-1", price="150.00"),
        h.line("B2", "C3", "2025-06-01 10:00:00", "PRD-1", price="150.00"),
    ]
    _, orders, _, _, _ = _model(spark, rows)
    out = {r["calendar_year"]: r for r in an.executive_kpis(orders).collect()}
    assert out[2024]["net_revenue"] == Decimal("100.00") and out[2024]["active_purchasers"] == 2
    assert out[2024]["return_rate_pct"] == 50.0 and out[2024]["arpu"] == 50.0
    assert out[2024]["yoy_net_revenue_growth_pct"] is None
    assert out[2025]["yoy_net_revenue_growth_pct"] == 200.0
    assert out[2025]["yoy_order_volume_growth_pct"] == 100.0
    assert out[2025]["gross_margin_pct"] == 97.33  # (300 - 2 x 4.00 cost) / 300


def test_rfm_equal_frequency_quintiles(spark):
    cust = h.customers(
        spark,
        [(f"C{i}", "A", "B", "a@b.example", 30.0, None, "R", "Direct", "2024-01-01", "Bronze") for i in range(1, 8)],
    )
    rows = [h.line(f"O{i}", f"C{i}", "2025-06-01 10:00:00", "PRD-1") for i in range(1, 8)]
    _, orders, _, d_cust, _ = _model(spark, rows, customers=cust)
    scores = an.rfm_scores(orders, d_cust).orderBy("customer_id")
    assert [r["f_score"] for r in scores.collect()] == [1, 1, 2, 2, 3, 4, 5]


def test_rfm_segment_rules_first_match():
    cases = {(5, 5, 5): "Champions", (5, 5, 1): "Lost / Inactive", (3, 1, 1): "Promising", (1, 1, 1): "Hibernating"}
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(r, f, m) for r, f, m in cases], "r int, f int, m int")
    got = {(x["r"], x["f"], x["m"]): x["s"] for x in df.select("*", an.rfm_segment("r", "f", "m").alias("s")).collect()}
    assert got == cases


def test_pareto_classes_and_cut_point(spark):
    rows = [
        h.line("O1", "C1", "2024-05-01 10:00:00", "PRD-1", price="70.00"),
        h.line("O2", "C1", "2024-05-01 10:00:00", "PRD-2", price="20.00"),
        h.line("O3", "C1", "2024-05-01 10:00:00", "PRD-3", price="10.00"),
    ]
    _, _, items, _, d_prod = _model(spark, rows)
    pareto = {r["product_id"]: r for r in an.product_pareto(items, d_prod).collect()}
    assert [pareto[p]["abc_revenue_class"][:7] for p in ("PRD-1", "PRD-2", "PRD-3")] == ["Class A", "Class B", "Class C"]
    assert pareto["PRD-2"]["cumulative_revenue_pct"] == 90.0
    curve = {r["product_id"]: r for r in an.pareto_curve(items, d_prod).collect()}
    assert [p for p, r in curve.items() if r["is_cut_point"]] == ["PRD-2"]
    assert curve["PRD-3"]["sku_rank"] == 3


def test_clv_ties_on_first_timestamp_count_once(spark):
    rows = [
        h.line("O1", "C1", "2024-05-01 10:00:00", "PRD-1", price="10.00"),
        h.line("O2", "C1", "2024-05-01 10:00:00", "PRD-2", price="20.00"),
        h.line("O3", "C1", "2024-06-01 10:00:00", "PRD-1", price="10.00"),
        h.line("O4", "C2", "2024-05-01 10:00:00", "PRD-1", status="Cancelled"),
        h.line("O5", "C2", "2024-07-01 10:00:00", "PRD-1", price="40.00"),
    ]
    _, orders, _, d_cust, _ = _model(spark, rows)
    clv = {r["customer_id"]: r for r in an.customer_lifetime_value(d_cust, orders).collect()}
    assert clv["C1"]["first_order_net_amount"] == Decimal("15.00") and clv["C1"]["total_orders"] == 3
    assert clv["C2"]["first_order_net_amount"] is None and clv["C2"]["total_spend"] == Decimal("40.00")
    assert clv["C3"]["total_orders"] == 0 and clv["C3"]["first_order_timestamp"] is None
    ch = {r["acquisition_channel"]: r for r in an.channel_clv(an.customer_lifetime_value(d_cust, orders, True)).collect()}
    assert ch["Direct"]["avg_first_order_value"] == 15.0 and ch["Social"]["converting_customers"] == 0
    assert ch["Social"]["repeat_purchase_rate_pct"] is None


def test_discount_bands_upper_bounds(spark):
    discs = ["0.0000", "0.1000", "0.2000", "0.3000", "0.3100"]
    rows = [h.line(f"O{i}", "C1", "2024-05-01 10:00:00", "PRD-1", disc=d) for i, d in enumerate(discs)]
    _, _, items, _, _ = _model(spark, rows)
    bands = sorted(r["discount_depth_band"] for r in an.discount_bands(items).collect())
    assert [b[:2] for b in bands] == ["1.", "2.", "3.", "4.", "5."]


def test_mom_uses_calendar_months(spark):
    rows = [
        h.line("O1", "C1", "2024-01-10 10:00:00", "PRD-1", price="100.00"),
        h.line("O2", "C1", "2024-03-10 10:00:00", "PRD-1", price="50.00"),
    ]
    _, orders, _, _, _ = _model(spark, rows)
    mom = {r["year_month"]: r for r in measures.revenue_mom(orders, warehouse.dim_date(spark)).collect()}
    assert len(mom) == 24
    assert mom["2024-02"]["mom_growth"] == -1.0
    assert mom["2024-03"]["mom_growth"] == 0.0 and mom["2024-03"]["prev_month_revenue"] == Decimal("0.00")
    rolling = measures.rolling_revenue(orders, warehouse.dim_date(spark)).filter(F.col("full_date") == "2024-04-08").first()
    assert rolling["rolling_net_revenue"] == Decimal("150.00")
    rolling = measures.rolling_revenue(orders, warehouse.dim_date(spark)).filter(F.col("full_date") == "2024-04-09").first()
    assert rolling["rolling_net_revenue"] == Decimal("50.00")


def _sold(spark, prices):
    """Items and products where each product has sold once, for the given price."""
    catalogue = h.products(spark, [(f"PRD-{i}", "N", "C", "S", "9.00", "1.00", None) for i in range(len(prices))])
    rows = [h.line(f"O{i}", "C1", "2025-05-01 10:00:00", f"PRD-{i}", price=p) for i, p in enumerate(prices)]
    _, _, items, _, d_prod = _model(spark, rows, products=catalogue)
    return items, d_prod


def test_shares_at_exactly_a_limit(spark):
    sold = _sold(spark, ["4.36", "1.09"])
    classes = {r["product_id"]: r["abc_revenue_class"][:7] for r in an.product_pareto(*sold).collect()}
    assert classes == {"PRD-0": "Class A", "PRD-1": "Class C"}
    assert [r["product_id"] for r in an.pareto_curve(*sold).collect() if r["is_cut_point"]] == ["PRD-0"]
    single = an.pareto_curve(*_sold(spark, ["91670247.29"]), cut=100).collect()
    assert [r["is_cut_point"] for r in single] == [True]


def test_means_round_exact_ties_away_from_zero(spark):
    pareto = spark.createDataFrame(
        [("A", Decimal(1), Decimal(1), 1.0), ("A", Decimal(1), Decimal(1), 1.01)],
        "abc_revenue_class string, net_revenue decimal(18,2), realized_gross_profit decimal(18,2), margin_variance_pts double",
    )
    assert an.abc_summary(pareto).first()["avg_margin_erosion_points"] == 1.01
    rows = [h.line("O1", "C1", "2025-05-01 10:00:00", "PRD-1", price="1.00"), h.line("O2", "C2", "2025-05-01 10:00:00", "PRD-1", price="1.01")]
    people = h.customers(
        spark, [(c, "A", "B", "a@b.example", 30.0, None, "R", "Direct", "2024-01-01", "Gold") for c in ("C1", "C2")]
    )
    _, orders, _, d_cust, _ = _model(spark, rows, customers=people)
    clv = an.customer_lifetime_value(d_cust, orders, keep_exact=True)
    assert an.channel_clv(clv).first()["avg_first_order_value"] == 1.01


def test_cohorts_of_a_calendar_longer_than_64_months(spark):
    rows = [("C1", 20100115), ("C1", 20100120), ("C1", 20171201), ("C2", 20100131), ("C2", 20100301), ("C3", 20171231), (None, 20100101)]
    orders = spark.createDataFrame([(c, d, "Completed") for c, d in rows], "customer_key string, date_key int, order_status string")
    found = {tuple(r)[:4] for r in an.cohort_retention(orders, max_period=95).collect()}
    assert found == {
        ("2010-01", 2, 0, 2), ("2010-01", 2, 2, 1), ("2010-01", 2, 95, 1), ("2017-12", 1, 0, 1),
    }
    assert {r["month_number"] for r in an.cohort_retention(orders).collect()} == {0, 2}
