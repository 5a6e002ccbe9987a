"""Business analytics over the star schema and clean lines.

Aggregations are keyed ``groupBy`` with partial (map-side) aggregation, so a
customer that owns a large share of all orders never concentrates rows in one
task. Global orderings (quintiles, Pareto running shares) use the distributed
ordering helper; plain windows appear only over tables bounded by design
(years, segments, classes).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import MONEY, money, pct, ratio, round_half_away, rounded_mean, rounded_ratio, share_at_most
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.ordering import global_row_number, global_running_sum, materialize
from shelfwise.operators.selection import with_ntiles



def completed() -> F.Column:
    """True on Completed orders or lines."""
    return F.col("order_status") == "Completed"


def zero_money() -> F.Column:
    return F.lit(0).cast(MONEY)


def _completed_sum(c: str) -> F.Column:
    return money(F.coalesce(F.sum(F.when(completed(), F.col(c))), zero_money()))


def _round_money_mean(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.avg(col), 2).cast("double")


# ---------------------------------------------------------------- scorecard


def executive_kpis(orders: DataFrame) -> DataFrame:
    """Yearly scorecard over orders with year-on-year growth of revenue and order volume."""
    yearly = orders.groupBy((F.col("date_key") / 10000).cast("int").alias("calendar_year")).agg(
        F.count(F.lit(1)).alias("total_orders_placed"),
        F.count_if(completed()).alias("completed_orders"),
        F.count_if(F.col("order_status") == "Returned").alias("returned_orders"),
        F.count_if(F.col("order_status") == "Cancelled").alias("cancelled_orders"),
        F.count_distinct("customer_key").alias("active_purchasers"),
        money(F.sum("gross_amount")).alias("gross_merchandise_value"),
        money(F.sum("discount_amount")).alias("total_discounts"),
        _completed_sum("net_amount").alias("net_revenue"),
        _completed_sum("cogs_amount").alias("cogs"),
        _completed_sum("gross_margin").alias("gross_profit"),
        F.sum("item_count").cast("long").alias("total_units_ordered"),
        F.sum(F.when(completed(), F.col("delivery_days"))).alias("_delivery"),
        F.count(F.when(completed(), F.col("delivery_days"))).alias("_delivered"),
    )
    # One row per year: a plain window over a table bounded by the calendar.
    by_year = Window.orderBy("calendar_year")
    prev_rev = F.lag("net_revenue").over(by_year)
    prev_orders = F.lag("completed_orders").over(by_year)
    return yearly.select(
        "calendar_year",
        "total_orders_placed",
        "completed_orders",
        "returned_orders",
        "cancelled_orders",
        "active_purchasers",
        "gross_merchandise_value",
        "total_discounts",
        "net_revenue",
        "cogs",
        "gross_profit",
        "total_units_ordered",
        pct("gross_profit", "net_revenue").alias("gross_margin_pct"),
        rounded_ratio("net_revenue", "completed_orders").alias("aov"),
        rounded_ratio("net_revenue", "active_purchasers").alias("arpu"),
        pct("returned_orders", "total_orders_placed").alias("return_rate_pct"),
        pct("cancelled_orders", "total_orders_placed").alias("cancellation_rate_pct"),
        rounded_ratio("_delivery", "_delivered", 1).alias("avg_delivery_days"),
        pct(F.col("net_revenue") - prev_rev, prev_rev).alias("yoy_net_revenue_growth_pct"),
        pct(F.col("completed_orders") - prev_orders, prev_orders).alias("yoy_order_volume_growth_pct"),
    ).orderBy("calendar_year")


# ---------------------------------------------------------------- cohorts


def active_months(orders: DataFrame) -> DataFrame:
    """Months in which each known customer completed an order, as an array of month numbers.

    A month's number is year * 12 + month - 1, so calendars of any length fit; the
    array has at most one entry per month of the calendar.
    """
    month = (F.floor(F.col("date_key") / 10000) * 12 + F.floor(F.col("date_key") / 100) % 100 - 1).cast("int")
    return (
        orders.filter(completed() & F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.collect_set(month).alias("months"))
    )


def cohort_retention(orders: DataFrame, max_period: int = 12) -> DataFrame:
    """Share of each first-purchase cohort active in each of the next ``max_period`` months.

    Customers are aggregated once; a cohort's size is its number of customers active in month 0.
    """
    first = active_months(orders).withColumn("cohort", F.array_min("months"))
    active = (
        first.select("cohort", F.explode("months").alias("month"))
        .withColumn("month_number", F.col("month") - F.col("cohort"))
        .filter(F.col("month_number") <= max_period)
        .groupBy("cohort", "month_number")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("initial_cohort_size", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        "initial_cohort_size",
        "month_number",
        "active_customers",
        pct("active_customers", "initial_cohort_size").alias("retention_rate_pct"),
    )


def cohort_matrix(orders: DataFrame, last_cohort: str = "2025-06", max_period: int = 12) -> DataFrame:
    """Cohort x month retention matrix (1 decimal), cohorts up to ``last_cohort``; empty cells NULL."""
    retention = cohort_retention(orders, max_period).filter(F.col("cohort_month") <= last_cohort)
    cell = pct("active_customers", "initial_cohort_size", 1)
    wide = (
        retention.withColumn("cell", cell)
        .groupBy("cohort_month", F.col("initial_cohort_size").alias("cohort_size"))
        .pivot("month_number", list(range(max_period + 1)))
        .agg(F.first("cell"))
    )
    return wide.select(
        "cohort_month", "cohort_size", *[F.col(str(m)).alias(f"m{m}") for m in range(max_period + 1)]
    ).orderBy("cohort_month")


# ---------------------------------------------------------------- RFM

# RFM segments, first match wins: (name, condition on r, f, m scores).
RFM_SEGMENTS = [
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal Customers", lambda r, f, m: (r >= 3) & (f >= 3) & (m >= 3)),
    ("Recent Customers", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("Potential Loyalists", lambda r, f, m: (r >= 3) & (f >= 2) & (m >= 2)),
    ("Promising", lambda r, f, m: (r == 3) & (f <= 2)),
    ("At Risk (High Value)", lambda r, f, m: (r <= 2) & (f >= 3) & (m >= 3)),
    ("Customers Needing Attention", lambda r, f, m: (r <= 2) & (f >= 2)),
    ("Hibernating", lambda r, f, m: (r <= 2) & (f <= 2) & (m <= 2)),
]
RFM_FALLBACK_SEGMENT = "Lost / Inactive"


def rfm_segment(r="r_score", f="f_score", m="m_score") -> F.Column:
    rc, fc, mc = (F.col(x) if isinstance(x, str) else x for x in (r, f, m))
    expr = None
    for name, rule in RFM_SEGMENTS:
        cond = rule(rc, fc, mc)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(RFM_FALLBACK_SEGMENT)


def rfm_scores(orders: DataFrame, dim_cust: DataFrame, snapshot: str = "2025-12-31 00:00:00") -> DataFrame:
    """Recency/frequency/monetary quintiles (5 is best), code and segment per buying customer."""
    snap = F.lit(snapshot).cast("timestamp_ntz")
    base = (
        orders.filter(completed() & F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.max("order_timestamp").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            money(F.sum("net_amount")).alias("monetary_value"),
            money(F.sum("gross_margin")).alias("total_gross_margin"),
        )
        .join(dim_cust.select("customer_key", "customer_id", "region", "loyalty_tier"), "customer_key")
    )
    seconds = F.timestamp_diff("SECOND", F.col("_last"), snap)
    base = base.withColumn("recency_days", round_half_away(seconds / 86400.0, 0).cast("long"))
    orders_by = {
        "r_score": [-F.col("recency_days"), F.col("customer_id")],
        "f_score": [F.col("frequency"), F.col("customer_id")],
        "m_score": [F.col("monetary_value"), F.col("customer_id")],
    }
    scored = with_ntiles(materialize(base), orders_by, 5)
    return scored.select(
        "customer_id",
        "region",
        "loyalty_tier",
        "recency_days",
        "frequency",
        "monetary_value",
        "total_gross_margin",
        "r_score",
        "f_score",
        "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias(
            "rfm_code"
        ),
        rfm_segment().alias("customer_segment"),
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Size, revenue, shares, averages and margin rate per RFM segment."""
    seg = scores.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        money(F.sum("monetary_value")).alias("total_net_revenue"),
        money(F.sum("total_gross_margin")).alias("total_gross_margin"),
        F.sum("recency_days").alias("_recency"),
        F.sum("frequency").alias("_orders"),
    )
    everything = Window.partitionBy()  # at most nine segment rows
    return seg.select(
        "customer_segment",
        "customer_count",
        pct("customer_count", F.sum("customer_count").over(everything)).alias("customer_share_pct"),
        "total_net_revenue",
        pct("total_net_revenue", F.sum("total_net_revenue").over(everything)).alias("revenue_share_pct"),
        "total_gross_margin",
        rounded_ratio("_recency", "customer_count", 1).alias("avg_recency_days"),
        rounded_ratio("_orders", "customer_count").alias("avg_orders_per_customer"),
        rounded_ratio("total_net_revenue", "customer_count").alias("avg_monetary_spend"),
        pct("total_gross_margin", "total_net_revenue").alias("segment_margin_rate_pct"),
    ).orderBy(F.col("total_net_revenue").desc())


# ---------------------------------------------------------------- Pareto / ABC

ABC_CLASSES = [
    (80.0, "Class A (Top 80% Revenue)"),
    (95.0, "Class B (Next 15% Revenue)"),
]
ABC_TAIL = "Class C (Long Tail 5%)"


def sku_sales(items: DataFrame) -> DataFrame:
    """Completed units, revenue and profit per known SKU (one row per sold SKU)."""
    return (
        items.filter(completed() & F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            F.sum(F.col("quantity").cast("long")).alias("total_units_sold"),
            money(F.sum("net_revenue")).alias("net_revenue"),
            money(F.sum("gross_profit")).alias("realized_gross_profit"),
        )
    )


def _total(df: DataFrame, column: str):
    row = df.agg(F.sum(column).alias("t")).first()
    return row["t"] if row else None


def product_pareto(items: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Per-SKU revenue, margin against target, running revenue/profit shares and ABC class."""
    sales = lookup_join(
        sku_sales(items),
        dim_prod,
        "product_key",
        how="inner",
        columns=["product_key", "product_id", "product_name", "category", "subcategory", "standard_margin_rate"],
    )
    sales = materialize(sales)  # one row per SKU, read by both totals and the first sort
    total_rev = _total(sales, "net_revenue")
    total_profit = _total(sales, "realized_gross_profit")
    running = global_running_sum(
        sales, [F.col("net_revenue").desc(), F.col("product_id").asc()], {"_cum_rev": "net_revenue"}
    )
    running = global_running_sum(
        running,
        [F.col("realized_gross_profit").desc(), F.col("product_id").asc()],
        {"_cum_profit": "realized_gross_profit"},
    )
    (first, class_a), (second, class_b) = ABC_CLASSES
    within = [share_at_most("_cum_rev", F.lit(total_rev), limit) for limit in (first, second)]
    abc = F.when(within[0], class_a).when(within[1], class_b)
    realized = pct("realized_gross_profit", "net_revenue")
    target = (F.col("standard_margin_rate") * 100).cast("double")
    return running.select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "total_units_sold",
        "net_revenue",
        "realized_gross_profit",
        realized.alias("realized_margin_pct"),
        target.alias("target_margin_pct"),
        round_half_away(realized - target, 2).alias("margin_variance_pts"),
        pct("_cum_rev", F.lit(total_rev)).alias("cumulative_revenue_pct"),
        pct("_cum_profit", F.lit(total_profit)).alias("cumulative_profit_pct"),
        abc.otherwise(ABC_TAIL).alias("abc_revenue_class"),
    )


def abc_summary(pareto: DataFrame) -> DataFrame:
    """SKU count, revenue share, profit, margin rate and mean erosion per ABC class."""
    cls = pareto.groupBy("abc_revenue_class").agg(
        F.count(F.lit(1)).alias("sku_count"),
        money(F.sum("net_revenue")).alias("class_total_revenue"),
        money(F.sum("realized_gross_profit")).alias("class_total_profit"),
        rounded_mean("margin_variance_pts").alias("avg_margin_erosion_points"),
    )
    everything = Window.partitionBy()  # at most three class rows
    return cls.select(
        "abc_revenue_class",
        "sku_count",
        "class_total_revenue",
        pct("class_total_revenue", F.sum("class_total_revenue").over(everything)).alias("revenue_share_pct"),
        "class_total_profit",
        pct("class_total_profit", "class_total_revenue").alias("class_margin_rate_pct"),
        "avg_margin_erosion_points",
    ).orderBy("abc_revenue_class")


def pareto_curve(items: DataFrame, dim_prod: DataFrame, cut: float = 80.0) -> DataFrame:
    """SKU rank share against cumulative revenue share, marking the first SKU at the cut."""
    sales = lookup_join(
        sku_sales(items).select("product_key", F.col("net_revenue").alias("sku_net_revenue")),
        dim_prod,
        "product_key",
        how="inner",
        columns=["product_key", "product_id", "category"],
    ).withColumn("_one", F.lit(1))
    sales = materialize(sales)
    total = _total(sales, "sku_net_revenue")
    n = sales.count()
    running = global_running_sum(
        sales,
        [F.col("sku_net_revenue").desc(), F.col("product_id").asc()],
        {"_cum": "sku_net_revenue", "_rank": "_one"},
    ).withColumn("sku_rank", F.col("_rank").cast("long"))
    running = running.withColumn("cumulative_revenue_pct", ratio(F.col("_cum") * 100.0, F.lit(total)))
    below = share_at_most("_cum", F.lit(total), cut) & (F.col("_cum") * 100 != F.lit(total) * F.lit(Decimal(str(cut))))
    first = running.filter(~below).agg(F.min("sku_rank").alias("r")).first()
    cut_rank = first["r"] if first else None
    return running.select(
        "product_id",
        "category",
        "sku_net_revenue",
        "sku_rank",
        ratio(F.col("sku_rank") * 100.0, F.lit(n)).alias("sku_rank_pct"),
        "cumulative_revenue_pct",
        (F.col("sku_rank") == F.lit(cut_rank)).alias("is_cut_point")
        if cut_rank is not None
        else F.lit(False).alias("is_cut_point"),
    )


# ---------------------------------------------------------------- lifetime value


def customer_lifetime_value(dim_cust: DataFrame, orders: DataFrame, keep_exact: bool = False) -> DataFrame:
    """All-time orders, Completed spend and margin and first-order value per customer.

    Two keyed aggregates: per (customer, order time), then per customer, where
    the earliest time's Completed orders give the first-order value (averaged
    when several orders share that time).
    """
    per_time = (
        orders.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key", "order_timestamp")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(completed(), F.col("net_amount"))).alias("spend"),
            F.sum(F.when(completed(), F.col("gross_margin"))).alias("margin"),
            F.count_if(completed()).alias("completed"),
        )
    )
    per_customer = per_time.groupBy("customer_key").agg(
        F.sum("n").alias("total_orders"),
        F.sum("spend").alias("total_spend"),
        F.sum("margin").alias("total_margin"),
        F.min("order_timestamp").alias("first_order_timestamp"),
        F.min_by(F.struct("spend", "completed"), "order_timestamp").alias("_first"),
    )
    first_exact = F.when(
        F.col("_first.completed") > 0, F.col("_first.spend") / F.col("_first.completed")
    )
    out = dim_cust.select("customer_key", "customer_id", "acquisition_channel", "acquisition_date").join(
        per_customer, "customer_key", "left"
    )
    cols = [
        "customer_id",
        "acquisition_channel",
        "acquisition_date",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        money(F.coalesce("total_spend", zero_money())).alias("total_spend"),
        money(F.coalesce("total_margin", zero_money())).alias("total_margin"),
        "first_order_timestamp",
        money(F.round(first_exact, 2)).alias("first_order_net_amount"),
    ]
    if keep_exact:
        cols.append(first_exact.alias("first_order_net_exact"))
    return out.select(*cols)


def channel_clv(clv: DataFrame) -> DataFrame:
    """Conversion, repeat rate, lifetime value and margin per acquisition channel.

    Pass a lifetime-value table built with ``keep_exact=True`` so first-order
    values are averaged unrounded.
    """
    first_col = "first_order_net_exact" if "first_order_net_exact" in clv.columns else "first_order_net_amount"
    ch = clv.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("acquired_customers"),
        F.count_if(F.col("total_orders") >= 1).alias("converting_customers"),
        F.count_if(F.col("total_orders") >= 2).alias("repeat_customers"),
        money(F.sum("total_spend")).alias("total_revenue"),
        money(F.sum("total_margin")).alias("total_gross_profit"),
        rounded_mean(first_col).alias("avg_first_order_value"),
    )
    return ch.select(
        "acquisition_channel",
        "acquired_customers",
        "converting_customers",
        pct("converting_customers", "acquired_customers").alias("conversion_rate_pct"),
        "repeat_customers",
        pct("repeat_customers", "converting_customers").alias("repeat_purchase_rate_pct"),
        "total_revenue",
        "total_gross_profit",
        "avg_first_order_value",
        rounded_ratio("total_revenue", "acquired_customers").alias("avg_clv_revenue"),
        rounded_ratio("total_gross_profit", "acquired_customers").alias("avg_clv_profit"),
        pct("total_gross_profit", "total_revenue").alias("channel_margin_rate_pct"),
    ).orderBy("acquisition_channel")


# ---------------------------------------------------------------- discounts and trends

# Discount-depth bands, upper bounds included, first match wins.
DISCOUNT_BANDS = [
    (0.0, "1. Full Price (0%)"),
    (0.10, "2. Light Discount (1-10%)"),
    (0.20, "3. Moderate Discount (11-20%)"),
    (0.30, "4. Deep Promo (21-30%)"),
]
DISCOUNT_TAIL = "5. Clearance (> 30%)"


def discount_band(c="discount_percent") -> F.Column:
    d = F.col(c) if isinstance(c, str) else c
    expr = F.when(d == 0, DISCOUNT_BANDS[0][1])
    for bound, label in DISCOUNT_BANDS[1:]:
        expr = expr.when(d <= bound, label)
    return expr.otherwise(DISCOUNT_TAIL)


def discount_bands(items: DataFrame) -> DataFrame:
    """Revenue, discounts, realized profit and margin, returns and units per discount band."""
    bands = items.groupBy(discount_band().alias("discount_depth_band")).agg(
        F.count(F.lit(1)).alias("total_line_items"),
        money(F.sum("gross_revenue")).alias("gross_revenue"),
        money(F.sum("discount_amount")).alias("discounts_granted"),
        _completed_sum("net_revenue").alias("realized_net_revenue"),
        _completed_sum("gross_profit").alias("realized_gross_profit"),
        F.count_if(F.col("is_returned") == 1).alias("_returns"),
        F.sum("quantity").alias("_units"),
    )
    return bands.select(
        "discount_depth_band",
        "total_line_items",
        "gross_revenue",
        "discounts_granted",
        "realized_net_revenue",
        "realized_gross_profit",
        pct("realized_gross_profit", "realized_net_revenue").alias("realized_margin_pct"),
        pct("_returns", "total_line_items").alias("return_rate_pct"),
        rounded_ratio("_units", "total_line_items").alias("avg_units_per_line"),
    ).orderBy("discount_depth_band")


def orders_with_calendar(orders: DataFrame, dim_dt: DataFrame, columns: list[str]) -> DataFrame:
    """Attach calendar attributes to orders by date_key (the calendar is broadcast)."""
    return lookup_join(orders, dim_dt, "date_key", how="inner", columns=["date_key", *columns])


def monthly_trend(orders: DataFrame, dim_dt: DataFrame) -> DataFrame:
    """Completed revenue, profit and margin % per month that has any order."""
    monthly = orders_with_calendar(orders, dim_dt, ["year_month"]).groupBy("year_month").agg(
        _completed_sum("net_amount").alias("net_revenue"),
        _completed_sum("gross_margin").alias("gross_profit"),
    )
    return monthly.select(
        "year_month", "net_revenue", "gross_profit", pct("gross_profit", "net_revenue").alias("gross_margin_pct")
    ).orderBy("year_month")


def headline_kpis(lines: DataFrame) -> DataFrame:
    """One-row dashboard headline at line grain."""
    head = lines.agg(
        _completed_sum("net_revenue").alias("net_revenue"),
        _completed_sum("cogs").alias("cogs"),
        F.count_if(completed()).alias("completed_lines"),
        F.count_if(F.col("is_return")).alias("_returns"),
        F.count(F.lit(1)).alias("_lines"),
    )
    gross_profit = money(F.col("net_revenue") - F.col("cogs"))
    return head.select(
        "net_revenue",
        "cogs",
        gross_profit.alias("gross_profit"),
        pct(gross_profit, "net_revenue", None).alias("gross_margin_pct"),
        "completed_lines",
        ratio("net_revenue", "completed_lines").alias("avg_line_value"),
        pct("_returns", "_lines", None).alias("return_rate_pct"),
    )


def channel_revenue_share(lines: DataFrame) -> DataFrame:
    """Completed revenue and its share per canonical channel (unmapped values kept)."""
    per = lines.filter(completed()).groupBy("channel").agg(money(F.sum("net_revenue")).alias("net_revenue"))
    everything = Window.partitionBy()  # one row per channel value
    return per.select(
        "channel", "net_revenue", pct("net_revenue", F.sum("net_revenue").over(everything), None).alias("revenue_share_pct")
    ).orderBy("channel")


def category_margin(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Completed revenue, realized margin and margin % per product category."""
    joined = lookup_join(
        lines.filter(completed()), products, "product_id", how="inner", columns=["product_id", "category"]
    )
    per = joined.groupBy("category").agg(
        money(F.sum("net_revenue")).alias("net_revenue"),
        money(F.sum("realized_gross_margin")).alias("gross_margin"),
    )
    return per.select(
        "category", "net_revenue", "gross_margin", pct("gross_margin", "net_revenue", None).alias("margin_pct")
    ).orderBy("category")


# ---------------------------------------------------------------- customer profile


def customer_360(
    customers: DataFrame, clv: DataFrame, rfm: DataFrame, lines: DataFrame, labels: DataFrame
) -> DataFrame:
    """One profile row per customer: master data, lifetime value, RFM and churn-window label.

    Every input has one row per customer, so the profile is a chain of
    customer_id joins over a single hash partitioning.
    """
    last_done = lines.filter(completed()).groupBy("customer_id").agg(
        F.max("order_timestamp").alias("last_completed_order_at")
    )
    out = customers.select("customer_id", "loyalty_tier", "region", "age_group")
    out = out.join(clv.select("customer_id", "total_orders", "total_spend", "total_margin"), "customer_id", "left")
    out = out.join(rfm.select("customer_id", "rfm_code", "customer_segment"), "customer_id", "left")
    out = out.join(last_done, "customer_id", "left")
    out = out.join(labels.select("customer_id", F.col("churn_90d").alias("churned_90d")), "customer_id", "left")
    return out.select(
        "customer_id",
        "loyalty_tier",
        "region",
        "age_group",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        money(F.coalesce("total_spend", zero_money())).alias("total_spend"),
        money(F.coalesce("total_margin", zero_money())).alias("total_margin"),
        "rfm_code",
        "customer_segment",
        "last_completed_order_at",
        "churned_90d",
    )
