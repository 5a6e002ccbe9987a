import datetime as dt
from decimal import Decimal

from shelfwise.operators import cleaning, warehouse
from tests import helpers as h


def test_dim_date_default_calendar(spark):
    d = warehouse.dim_date(spark)
    assert d.count() == 731
    rows = {str(r["full_date"]): r for r in d.filter("month_number = 11 AND day_of_month IN (14, 15)").collect()}
    assert rows["2024-11-14"]["is_holiday_season"] == 0
    assert rows["2024-11-15"]["is_holiday_season"] == 1
    first = d.filter("date_key = 20240101").first()
    assert first["day_of_week"] == 1 and first["day_name"] == "Monday" and first["month_name"] == "January"
    assert d.filter("date_key = 20240106").first()["is_weekend"] == 1


def test_facts_keys_and_order_rollup(spark):
    products = cleaning.clean_products(h.simple_catalogue(spark))
    customers = cleaning.clean_customers(h.simple_customers(spark))
    raw = h.lines(
        spark,
        [
            h.line("O2", "C1", "2024-03-01 10:00:00", "PRD-1", shipping="4.99"),
            h.line("O2", "C1", "2024-03-01 10:00:00", "PRD-2", shipping="4.99"),
            h.line("O2", "C1", "2024-03-01 10:00:00", "PRD-3", shipping="4.99", qty=-1, status="Returned"),
            h.line("O1", "C9", "2024-03-02 10:00:00", "PRD-9", channel="Marketplace"),
        ],
    )
    lines = cleaning.clean_order_lines(raw, products)
    d_cust = warehouse.dim_customer(customers, dt.datetime(2025, 1, 1))
    d_prod = warehouse.dim_product(products, dt.datetime(2025, 1, 1))
    d_chan = warehouse.dim_channel(spark)
    assert [r["customer_key"] for r in d_cust.orderBy("customer_id").collect()] == [1, 2, 3]
    orders = {r["order_id"]: r for r in warehouse.fact_orders(lines, d_cust, d_chan).collect()}
    assert orders["O1"]["order_key"] == 1 and orders["O2"]["order_key"] == 2
    o2 = orders["O2"]
    assert o2["shipping_cost"] == Decimal("4.99")
    assert o2["item_count"] == 3 and o2["is_returned"] == 1
    assert o2["gross_amount"] == Decimal("30.00") and o2["cogs_amount"] == Decimal("31.00")  # 3 lines at 10.00
    assert o2["gross_margin"] == Decimal("-1.00") and o2["date_key"] == 20240301
    assert orders["O1"]["customer_key"] is None and orders["O1"]["channel_key"] is None
    assert orders["O1"]["cogs_amount"] == Decimal("0.00")
    items = warehouse.fact_order_items(lines, d_cust, d_prod, d_chan, warehouse.fact_orders(lines, d_cust, d_chan))
    keys = [(r["item_key"], r["order_id"]) for r in items.orderBy("item_key").collect()]
    assert keys == [(1, "O1"), (2, "O2"), (3, "O2"), (4, "O2")]
    o1_item = items.filter("order_id = 'O1'").first()
    assert o1_item["product_key"] is None and o1_item["gross_profit"] is None


def test_dimension_keys_equal_window_numbering(spark, data_dir):
    import os

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from shelfwise.plans.model import RetailModel

    m = RetailModel.from_folder(spark, os.path.join(data_dir, "odd"))
    for dim, natural, key in ((m.dim_customer, "customer_id", "customer_key"), (m.dim_product, "product_id", "product_key")):
        ref = dim.withColumn("ref", F.row_number().over(Window.orderBy(natural)))
        assert ref.filter(F.col(key) != F.col("ref")).count() == 0
    orders = m.fact_orders
    ref = orders.withColumn("ref", F.row_number().over(Window.orderBy("order_id")))
    assert ref.filter(F.col("order_key") != F.col("ref")).count() == 0
    assert m.fact_order_items.select("item_key").distinct().count() == m.lines.count()


def test_item_keys_follow_orders_and_unread_items_are_not_built(spark, data_dir):
    import os

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from shelfwise.plans.model import RetailModel

    m = RetailModel.from_folder(spark, os.path.join(data_dir, "odd"))
    items = m.fact_order_items
    ref = items.withColumn("ref", F.row_number().over(Window.orderBy("item_key")))
    assert ref.filter(F.col("item_key") != F.col("ref")).count() == 0
    by_key = items.withColumn("before", F.lag("order_id").over(Window.orderBy("item_key")))
    assert by_key.filter("before > order_id").count() == 0
    # The items are a plan over the stored lines, not a stored copy of their own.
    assert "Join" in items._jdf.queryExecution().optimizedPlan().toString()
