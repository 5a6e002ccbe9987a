"""BI measures: revenue, order and customer measures, time intelligence and slicing.

Ratios are fractions and 0 on a zero denominator, as BI ``DIVIDE`` gives.
The grouping columns stand for the dimension filters of a report. Calendar
windows run over the calendar dimension, which is bounded by its date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import MONEY, money, ratio, ratio_or_zero
from shelfwise.operators.analytics import completed, orders_with_calendar, zero_money
from shelfwise.operators.joins import lookup_join


def _completed_money(c: str) -> F.Column:
    return money(F.coalesce(F.sum(F.when(completed(), F.col(c))), zero_money()))


def revenue_measures(orders: DataFrame, dim_dt: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Gross revenue, discounts and effective discount (all statuses); Completed revenue, COGS, profit, margin."""
    by = by or ["year_month"]
    agg = orders_with_calendar(orders, dim_dt, by).groupBy(*by).agg(
        money(F.sum("gross_amount")).alias("total_gross_revenue"),
        money(F.sum("discount_amount")).alias("total_discounts"),
        _completed_money("net_amount").alias("net_revenue"),
        _completed_money("cogs_amount").alias("total_cogs"),
    )
    gross_profit = money(F.col("net_revenue") - F.col("total_cogs"))
    return agg.select(
        *by,
        "total_gross_revenue",
        "total_discounts",
        ratio_or_zero("total_discounts", "total_gross_revenue").alias("effective_discount"),
        "net_revenue",
        "total_cogs",
        gross_profit.alias("gross_profit"),
        ratio_or_zero(gross_profit, "net_revenue").alias("gross_margin"),
    ).orderBy(*by)


def order_measures(orders: DataFrame, dim_dt: DataFrame, dim_chan: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Orders, Completed and returned orders, return rate, order value and delivery days."""
    by = by or ["year_month", "channel_name"]
    cal_cols = [c for c in by if c in dim_dt.columns]
    joined = orders_with_calendar(orders, dim_dt, cal_cols)
    joined = lookup_join(joined, dim_chan, "channel_key", columns=["channel_key", "channel_name"])
    agg = joined.groupBy(*by).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct(F.when(completed(), F.col("order_id"))).alias("completed_orders"),
        F.count_distinct(F.when(F.col("is_returned") == 1, F.col("order_id"))).alias("returned_orders"),
        F.sum(F.when(completed(), F.col("net_amount"))).alias("_completed_net"),
        F.avg(F.when(completed(), F.col("delivery_days"))).alias("avg_delivery_days"),
    )
    return agg.select(
        *by,
        "total_orders",
        "completed_orders",
        "returned_orders",
        ratio_or_zero("returned_orders", "total_orders").alias("return_rate"),
        ratio_or_zero("_completed_net", "completed_orders").alias("average_order_value"),
        "avg_delivery_days",
    ).orderBy(*by)


def customer_measures(
    orders: DataFrame, dim_dt: DataFrame, dim_cust: DataFrame, by: list[str] | None = None
) -> DataFrame:
    """Active customers, ARPU, repeat customers and rate and historical CLV per group.

    Aggregates first per (group, customer), then per group, so repeat buyers
    are counted inside the same group and no customer's orders meet in one task.
    """
    by = by or ["calendar_year", "calendar_quarter", "loyalty_tier"]
    cal_cols = [c for c in by if c in dim_dt.columns]
    cust_cols = [c for c in by if c in dim_cust.columns and c not in cal_cols]
    done = orders.filter(completed())
    joined = orders_with_calendar(done, dim_dt, cal_cols).join(
        dim_cust.select("customer_key", *cust_cols), "customer_key", "inner"
    )
    per_customer = joined.groupBy(*by, "customer_key").agg(
        F.count_distinct("order_id").alias("n_orders"), F.sum("net_amount").alias("revenue")
    )
    agg = per_customer.groupBy(*by).agg(
        F.count(F.lit(1)).alias("active_customers"),
        money(F.sum("revenue")).alias("net_revenue"),
        F.count_if(F.col("n_orders") >= 2).alias("repeat_customers"),
        F.avg(F.col("revenue").cast("double")).alias("clv_historical"),
    )
    return agg.select(
        *by,
        "active_customers",
        "net_revenue",
        ratio_or_zero("net_revenue", "active_customers").alias("arpu"),
        "repeat_customers",
        ratio_or_zero("repeat_customers", "active_customers").alias("repeat_rate"),
        F.coalesce("clv_historical", F.lit(0.0)).alias("clv_historical"),
    ).orderBy(*by)


def _monthly_completed_revenue(orders: DataFrame, dim_dt: DataFrame) -> DataFrame:
    months = dim_dt.select("year_month").distinct()
    sales = (
        orders_with_calendar(orders.filter(completed()), dim_dt, ["year_month"])
        .groupBy("year_month")
        .agg(money(F.sum("net_amount")).alias("net_revenue"))
    )
    return months.join(sales, "year_month", "left").withColumn(
        "net_revenue", F.coalesce("net_revenue", zero_money())
    )


def _shift_month(year_month: str, months: int) -> F.Column:
    first_day = F.to_date(F.concat(F.col(year_month), F.lit("-01")))
    return F.date_format(F.add_months(first_day, months), "yyyy-MM")


def _compare_months(orders: DataFrame, dim_dt: DataFrame, months_back: int, prev_name: str, growth_name: str) -> DataFrame:
    monthly = _monthly_completed_revenue(orders, dim_dt)
    prev = monthly.select(
        _shift_month("year_month", months_back).alias("year_month"), F.col("net_revenue").alias(prev_name)
    )
    out = monthly.join(prev, "year_month", "left").withColumn(prev_name, F.coalesce(prev_name, zero_money()))
    growth = ratio_or_zero(F.col("net_revenue") - F.col(prev_name), prev_name)
    return out.select("year_month", "net_revenue", prev_name, growth.alias(growth_name)).orderBy("year_month")


def revenue_yoy(orders: DataFrame, dim_dt: DataFrame) -> DataFrame:
    """Completed revenue per calendar month against the same month a year earlier."""
    return _compare_months(orders, dim_dt, 12, "net_revenue_py", "yoy_growth")


def revenue_mom(orders: DataFrame, dim_dt: DataFrame) -> DataFrame:
    """Completed revenue per calendar month against the previous calendar month."""
    return _compare_months(orders, dim_dt, 1, "prev_month_revenue", "mom_growth")


def rolling_revenue(orders: DataFrame, dim_dt: DataFrame, days: int = 90) -> DataFrame:
    """Completed revenue in the ``days`` days ending on each calendar date (both ends included)."""
    daily = (
        orders.filter(completed())
        .groupBy("date_key")
        .agg(F.sum("net_amount").alias("_day_revenue"))
    )
    cal = dim_dt.select("date_key", "full_date").join(daily, "date_key", "left")
    # The window runs over the calendar (one row per day), not over the facts.
    trailing = Window.orderBy(F.unix_date("full_date")).rangeBetween(-(days - 1), 0)
    rolling = F.coalesce(F.sum("_day_revenue").over(trailing), F.lit(0).cast(MONEY))
    return cal.select("full_date", money(rolling).alias(f"rolling_net_revenue")).orderBy("full_date")


def slice_orders(
    orders: DataFrame,
    dim_chan: DataFrame,
    dim_cust: DataFrame,
    start: str | None = "2025-01-01",
    end: str | None = "2025-06-30",
    channels: list[str] | None = ("Web", "Mobile App"),
    tiers: list[str] | None = ("Gold", "Platinum"),
    regions: list[str] | None = None,
) -> DataFrame:
    """Orders in a date range whose channel, loyalty tier and region are listed.

    An empty list means no filter on that dimension; ``regions=None`` means
    every clean region. Filters are semi-joins against the filtered dimension.
    """
    out = orders
    if start:
        out = out.filter(F.col("date_key") >= int(start.replace("-", "")))
    if end:
        out = out.filter(F.col("date_key") <= int(end.replace("-", "")))
    if channels:
        keys = dim_chan.filter(F.col("channel_name").isin(list(channels))).select("channel_key")
        out = out.join(F.broadcast(keys), "channel_key", "left_semi")
    cust = dim_cust
    filter_customers = False
    if tiers:
        cust = cust.filter(F.col("loyalty_tier").isin(list(tiers)))
        filter_customers = True
    if regions is None or regions:
        if regions:
            cust = cust.filter(F.col("region").isin(list(regions)))
        filter_customers = True
    if filter_customers:
        out = out.join(cust.select("customer_key"), "customer_key", "left_semi")
    return out.select(*orders.columns)


def revenue_decomposition(
    items: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame, dim_chan: DataFrame
) -> DataFrame:
    """Completed revenue drilled category -> region -> channel, with a subtotal at each level."""
    done = items.filter(completed())
    done = lookup_join(done, dim_prod, "product_key", columns=["product_key", "category"])
    done = done.join(dim_cust.select("customer_key", "region"), "customer_key", "left")
    done = lookup_join(done, dim_chan, "channel_key", columns=["channel_key", "channel_name"])
    rolled = done.rollup("category", "region", "channel_name").agg(
        money(F.sum("net_revenue")).alias("net_revenue"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.select(level.alias("level"), "category", "region", "channel_name", "net_revenue").orderBy(
        "level", "category", "region", "channel_name"
    )


def category_discount_profile(items: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Effective discount, realized margin and order count per product category."""
    joined = lookup_join(items, dim_prod, "product_key", how="inner", columns=["product_key", "category"])
    agg = joined.groupBy("category").agg(
        F.sum("discount_amount").alias("_disc"),
        F.sum("gross_revenue").alias("_gross"),
        F.sum(F.when(completed(), F.col("gross_profit"))).alias("_gp"),
        F.sum(F.when(completed(), F.col("net_revenue"))).alias("_net"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    return agg.select(
        "category",
        ratio_or_zero("_disc", "_gross").alias("effective_discount"),
        ratio_or_zero("_gp", "_net").alias("gross_margin"),
        "total_orders",
    ).orderBy("category")


def margin_leakage(items: DataFrame, dim_prod: DataFrame, points: float = 5.0) -> DataFrame:
    """Target versus realized margin and return rate per SKU, flagging erosion above ``points``."""
    per_sku = items.filter(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum(F.when(completed(), F.col("gross_profit"))).alias("_gp"),
        F.sum(F.when(completed(), F.col("net_revenue"))).alias("_net"),
        F.count_if(F.col("is_returned") == 1).alias("_returns"),
        F.count(F.lit(1)).alias("_lines"),
    )
    joined = lookup_join(
        per_sku,
        dim_prod,
        "product_key",
        how="inner",
        columns=["product_key", "product_id", "product_name", "category", "standard_margin_rate"],
    )
    target = (F.col("standard_margin_rate") * 100).cast("double")
    realized = F.lit(100.0) * ratio("_gp", "_net")
    erosion = target - realized
    return joined.select(
        "product_id",
        "product_name",
        "category",
        target.alias("standard_margin_rate_pct"),
        realized.alias("realized_margin_pct"),
        erosion.alias("margin_erosion_pts"),
        (F.lit(100.0) * ratio("_returns", "_lines")).alias("return_rate_pct"),
        F.coalesce(erosion > points, F.lit(False)).alias("erosion_alert"),
    )
