from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.operators import cleaning
from tests import helpers as h


def test_products_dedup_trim_title_and_lead_time_median(spark):
    raw = h.products(
        spark,
        [
            ("PRD-1", " Lamp ", "home office", "Lighting", "10.00", "4.00", 5.0),
            ("PRD-1", " Lamp ", "home office", "Lighting", "10.00", "4.00", 5.0),  # exact replay
            ("PRD-2", "Bulb", "HOME OFFICE", "Lighting", "4.00", "5.00", 10.0),  # costs more than price
            ("PRD-3", "Shade", "Home Office", "\tLighting", "8.00", "2.00", None),
            ("PRD-4", "Desk", "Home Office", "Desks", "99.99", "33.33", None),
        ],
    )
    out = {r["product_id"]: r for r in cleaning.clean_products(raw).collect()}
    assert len(out) == 4
    assert out["PRD-1"]["product_name"] == "Lamp"
    assert {r["category"] for r in out.values()} == {"Home Office"}
    assert out["PRD-3"]["supplier_lead_time_days"] == 7  # median of 5 and 10 is 7.5, truncated
    assert out["PRD-4"]["supplier_lead_time_days"] == 5  # no known lead time in the subcategory
    assert out["PRD-2"]["standard_margin"] == Decimal("-1.00")
    assert out["PRD-2"]["standard_margin_rate"] == Decimal("-0.2500")
    assert out["PRD-4"]["standard_margin_rate"] == Decimal("0.6667")


def test_customers_age_median_bins_and_text(spark):
    # Customer names and e-mails below are made up for the test.
    raw = h.customers(
        spark,
        [
            ("C1", " Ann ", "Lee", " ANN@X.EXAMPLE ", 25.0, None, "\tEastvale ", "Direct", "2024-01-01", "Gold"),
            ("C1", " Ann ", "Lee", " ANN@X.EXAMPLE ", 25.0, None, "\tEastvale ", "Direct", "2024-01-01", "Gold"),
            ("C2", "Bo", "Kim", "bo@x.example", 26.0, "30k-60k", "Westmarch", "Search", "2024-02-01", "Bronze"),
            ("C3", "Cy", "Ng", "cy@x.example", 65.0, "30k-60k", "Northland", "Social", "2024-03-01", "Silver"),
            ("C4", "Di", "Oh", "di@x.example", 66.0, "30k-60k", "Northland", "Social", "2024-03-01", "Silver"),
            ("C5", "Ed", "Po", "ed@x.example", None, "30k-60k", "Northland", "Social", "2024-03-01", "Silver"),
            ("C6", "Fy", "Qu", "fy@x.example", 999.0, "30k-60k", "Northland", "Social", "2024-03-01", "Silver"),
        ],
    )
    out = {r["customer_id"]: r for r in cleaning.clean_customers(raw).collect()}
    assert len(out) == 6
    assert out["C1"]["email"] == "ann@x.example"
    assert out["C1"]["region"] == "Eastvale"
    assert out["C1"]["income_bracket"] == "Unknown"
    assert [out[c]["age_group"] for c in ("C1", "C2", "C3", "C4")] == ["18-25", "26-35", "51-65", "65+"]
    # median of 25, 26, 65, 66, 999 over de-duplicated rows is 65
    assert out["C5"]["age"] == 65
    assert out["C6"]["age_group"] is None
    assert str(out["C1"]["acquisition_date"]) == "2024-01-01"


def test_order_lines_dedup_quarantine_and_financials(spark):
    products = cleaning.clean_products(h.simple_catalogue(spark))
    raw = h.lines(
        spark,
        [
            h.line("O1", "C1", "2024-03-01 10:00:00", "PRD-1", qty=-2, disc="0.1000", status="Completed"),
            h.line("O2", "C1", "2024-03-02 10:00:00", "PRD-1", channel="web"),
            h.line("O2", "C1", "2024-03-02 10:00:00", "PRD-1", channel="Web"),  # differs only in spelling
            h.line("O3", "C2", "2024/03/03 09:00:00", "PRD-9", status="Returned"),  # unknown SKU
            h.line("O4", "C2", "2025-02-30 11:00:00", "PRD-1"),  # impossible date
            h.line("O5", "C2", None, "PRD-1"),
            h.line("O6", "C3", "2024-03-04 10:00:00", "PRD-2", price="1.25", disc="0.1000"),
            h.line("O6", "C3", "2024-03-04 10:00:00", "PRD-2", price="1.25", disc="0.1000"),  # replay
        ],
    )
    split = cleaning.split_order_lines(raw, products)
    clean = split.clean.collect()
    assert len(clean) == 5
    assert split.quarantine.count() == 2
    reasons = sorted(r["quarantine_reason"] for r in split.quarantine.collect())
    assert reasons == ["missing order_timestamp", "unreadable order_timestamp"]
    o1 = [r for r in clean if r["order_id"] == "O1"][0]
    assert o1["is_return"] is True and o1["quantity"] == 2
    assert o1["realized_net_revenue"] == Decimal("18.00")
    assert o1["cogs"] == Decimal("8.00") and o1["realized_gross_margin"] == Decimal("10.00")
    assert sorted(r["channel"] for r in clean if r["order_id"] == "O2") == ["Web", "Web"]
    o3 = [r for r in clean if r["order_id"] == "O3"][0]
    assert o3["unit_cost"] is None and o3["cogs"] is None and o3["realized_net_revenue"] == Decimal("0.00")
    assert o3["order_year_month"] == "2024-03"
    o6 = [r for r in clean if r["order_id"] == "O6"][0]
    assert o6["discount_amount"] == Decimal("0.13") and o6["net_revenue"] == Decimal("1.12")


def test_mart_drops_orphans_and_computes_tenure(spark):
    products = cleaning.clean_products(h.simple_catalogue(spark))
    customers = cleaning.clean_customers(h.simple_customers(spark))
    raw = h.lines(
        spark,
        [
            h.line("O1", "C1", "2024-01-05 10:00:00", "PRD-1"),
            h.line("O2", "C9", "2024-01-05 10:00:00", "PRD-1"),  # unknown customer
            h.line("O3", "C2", "2024-01-31 23:00:00", "PRD-2"),  # before acquisition
        ],
    )
    mart = cleaning.analytical_mart(cleaning.clean_order_lines(raw, products), customers, products)
    rows = {r["order_id"]: r for r in mart.collect()}
    assert set(rows) == {"O1", "O3"}
    assert rows["O1"]["customer_tenure_days_at_order"] == 4
    assert rows["O3"]["customer_tenure_days_at_order"] == -1
    assert rows["O1"]["category"] == "Home Office"
    assert mart.filter(F.col("loyalty_tier").isNull()).count() == 0


def test_bad_prices_pass_cleaning(spark):
    rows = [("PRD-1", "Free", "Kitchen", "Pans", "0.00", "4.00", 1.0), ("PRD-2", "Odd", "Kitchen", "Pans", "0.01", "5.00", 1.0)]
    cleaned = cleaning.clean_products(h.products(spark, rows)).collect()
    assert [r["standard_margin_rate"] for r in cleaned] == [None, None]


def test_tables_are_computed_once_for_all_formats(spark, scratch):
    from pyspark.sql import functions as F

    from shelfwise.sources.tables import write_table

    rows = spark.range(50).select(F.uuid().alias("drawn"), (F.col("id") % 3).cast("string").alias("part"))
    paths = write_table(rows, scratch, "drawn", ("csv", "parquet"), partition_by=["part"])
    stored, exported = spark.read.parquet(paths["parquet"]), spark.read.option("header", True).csv(paths["csv"])
    assert exported.columns == ["drawn", "part"] and exported.exceptAll(stored.select("drawn", "part")).count() == 0
