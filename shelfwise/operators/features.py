"""Point-in-time customer features at a cutoff, and the churn label after it.

History is every clean line at or before the cutoff; the outcome window is
(cutoff, cutoff + horizon]. Lines after the cutoff never reach a feature.

All per-customer statistics come from keyed aggregates with map-side partial
aggregation: first per (customer, order), then per customer. A customer that
owns a large share of all lines therefore never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import lookup_join

DEFAULT_CUTOFF = "2025-10-01 00:00:00"
DEFAULT_HORIZON_DAYS = 90

# Defaults for customers with no Completed history.
DEFAULT_PRIMARY_CHANNEL = "Web"
DEFAULT_PRIMARY_PAYMENT = "Credit Card"

NUMERIC_FEATURES = [
    "age",
    "tenure_days",
    "recency_days",
    "frequency",
    "total_net_spend",
    "avg_order_value",
    "max_order_value",
    "total_gross_profit",
    "total_items",
    "avg_items_per_order",
    "avg_discount_received",
    "return_rate",
    "cancellation_rate",
    "orders_last_30d",
    "orders_last_90d",
    "order_velocity_ratio",
    "distinct_categories",
    "gross_margin_ratio",
]
CATEGORICAL_FEATURES = [
    "region",
    "acquisition_channel",
    "loyalty_tier",
    "primary_channel",
    "primary_payment",
    "income_bracket",
]
MODEL_INPUTS = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABEL = "churn_90d"


def _ts(value: str) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def _completed() -> F.Column:
    return F.col("order_status") == "Completed"


def history(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Lines at or before the cutoff (any status)."""
    return lines.filter(F.col("order_timestamp") <= _ts(cutoff))


def churn_labels(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Eligible customers (a line at or before the cutoff) and their churn label.

    One aggregate over lines up to the end of the outcome window: eligible when
    a history line exists, label 0 when a Completed line falls in the window.
    """
    cut = _ts(cutoff)
    end = cut + F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    ts = F.col("order_timestamp")
    per = (
        lines.filter(ts <= end)
        .groupBy("customer_id")
        .agg(
            F.count_if(ts <= cut).alias("_history"),
            F.count_if(_completed() & (ts > cut)).alias("_active"),
        )
    )
    return per.filter(F.col("_history") > 0).select(
        "customer_id", F.when(F.col("_active") > 0, 0).otherwise(1).cast("int").alias(LABEL)
    )


def order_level_history(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """History rolled up to (customer, order): line counts and Completed line sums."""
    return history(lines, cutoff).groupBy("customer_id", "order_id").agg(*_line_sums())


def _line_sums() -> list[F.Column]:
    """Line counts and Completed line sums, which add up over any split of an order's lines."""
    done = _completed()
    return [
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_return")).alias("n_return_lines"),
        F.count_if(F.col("order_status") == "Cancelled").alias("n_cancel_lines"),
        F.count_if(done).alias("c_lines"),
        F.sum(F.when(done, F.col("net_revenue"))).alias("c_net"),
        F.max(F.when(done, F.col("net_revenue"))).alias("c_net_max"),
        F.sum(F.when(done, F.col("realized_gross_margin"))).alias("c_margin"),
        F.sum(F.when(done, F.col("quantity"))).alias("c_qty"),
        F.sum(F.when(done, F.col("discount_percent"))).alias("c_disc"),
        F.max(F.when(done, F.col("order_timestamp"))).alias("c_last"),
    ]


def customer_history_stats(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per-customer spend, friction and velocity statistics over history (eligible customers).

    Spend columns are NULL for customers without a Completed history line.
    """
    return _history_stats(order_level_history(lines, cutoff), cutoff)


def _history_stats(per_order: DataFrame, cutoff: str) -> DataFrame:
    def since(days: int) -> F.Column:
        return F.col("c_last") >= _ts(cutoff) - F.expr(f"INTERVAL {days} DAYS")

    agg = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("n_return_lines").alias("_returns"),
        F.sum("n_cancel_lines").alias("_cancels"),
        F.sum("c_lines").alias("_c_lines"),
        F.count_if(F.col("c_lines") > 0).alias("_c_orders"),
        F.sum("c_net").alias("_c_net"),
        F.max("c_net_max").alias("_c_net_max"),
        F.sum("c_margin").alias("_c_margin"),
        F.sum("c_qty").alias("_c_qty"),
        F.sum("c_disc").alias("_c_disc"),
        F.max("c_last").alias("last_completed_at"),
        F.count_if(since(30)).alias("orders_last_30d"),
        F.count_if(since(90)).alias("orders_last_90d"),
    )
    has = F.col("_c_lines") > 0
    c_lines = F.col("_c_lines").cast("double")
    return agg.select(
        "customer_id",
        F.when(has, F.col("_c_orders")).cast("int").alias("frequency"),
        F.when(has, F.col("_c_net")).cast("double").alias("total_net_spend"),
        F.when(has, F.col("_c_net") / c_lines).cast("double").alias("avg_order_value"),
        F.when(has, F.col("_c_net_max")).cast("double").alias("max_order_value"),
        F.when(has, F.coalesce(F.col("_c_margin"), F.lit(0))).cast("double").alias("total_gross_profit"),
        F.when(has, F.col("_c_qty")).cast("int").alias("total_items"),
        F.when(has, F.col("_c_qty") / c_lines).cast("double").alias("avg_items_per_order"),
        F.when(has, F.col("_c_disc") / c_lines).cast("double").alias("avg_discount_received"),
        (F.col("_returns") / F.col("_orders")).cast("double").alias("return_rate"),
        (F.col("_cancels") / F.col("_orders")).cast("double").alias("cancellation_rate"),
        F.col("orders_last_30d").cast("int").alias("orders_last_30d"),
        F.col("orders_last_90d").cast("int").alias("orders_last_90d"),
        velocity_ratio("orders_last_30d", "orders_last_90d").alias("order_velocity_ratio"),
        "last_completed_at",
    )


def velocity_ratio(n30, n90) -> F.Column:
    """orders_last_30d / (orders_last_90d / 3 + 0.1); always finite."""
    a = F.col(n30) if isinstance(n30, str) else n30
    b = F.col(n90) if isinstance(n90, str) else n90
    return (a.cast("double") / (b.cast("double") / 3.0 + 0.1)).cast("double")


SPEND_COLUMNS = [
    "frequency",
    "total_net_spend",
    "avg_order_value",
    "max_order_value",
    "total_gross_profit",
    "total_items",
    "avg_items_per_order",
    "avg_discount_received",
]


def customer_spend_features(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Spend, order count, item and discount features over Completed history lines."""
    stats = customer_history_stats(lines, cutoff)
    return stats.filter(F.col("frequency").isNotNull()).select("customer_id", *SPEND_COLUMNS)


def customer_friction_features(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Returned and Cancelled lines per distinct order over history (can exceed 1)."""
    return customer_history_stats(lines, cutoff).select("customer_id", "return_rate", "cancellation_rate")


def customer_velocity_features(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Completed orders in the 30 and 90 days up to the cutoff and their ratio."""
    return customer_history_stats(lines, cutoff).select(
        "customer_id", "orders_last_30d", "orders_last_90d", "order_velocity_ratio"
    )


def customer_preferences(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Most frequent channel and payment method per customer (ties to the smallest value).

    ``mode`` keeps a value->count map per group and merges partial maps, so the
    per-customer work is spread over the map side.
    """
    prefs = history(lines, cutoff).groupBy("customer_id").agg(
        F.mode("channel", True).alias("primary_channel"), F.mode("payment_method", True).alias("primary_payment")
    )
    return prefs.select(
        "customer_id",
        F.coalesce("primary_channel", F.lit(DEFAULT_PRIMARY_CHANNEL)).alias("primary_channel"),
        F.coalesce("primary_payment", F.lit(DEFAULT_PRIMARY_PAYMENT)).alias("primary_payment"),
    )


def category_breadth(lines: DataFrame, products: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Distinct clean categories per customer over history lines (0 when all SKUs are unknown)."""
    hist = lookup_join(history(lines, cutoff), products, "product_id", columns=["product_id", "category"])
    return hist.groupBy("customer_id").agg(F.count_distinct("category").cast("int").alias("distinct_categories"))


FEATURE_COLUMNS = [
    "customer_id",
    "acquisition_date",
    "age",
    "income_bracket",
    "region",
    "acquisition_channel",
    "loyalty_tier",
    "tenure_days",
    "recency_days",
    "frequency",
    "total_net_spend",
    "avg_order_value",
    "max_order_value",
    "total_gross_profit",
    "total_items",
    "avg_items_per_order",
    "avg_discount_received",
    "return_rate",
    "cancellation_rate",
    "orders_last_30d",
    "orders_last_90d",
    "order_velocity_ratio",
    "primary_channel",
    "primary_payment",
    "distinct_categories",
    "gross_margin_ratio",
    LABEL,
]


def customer_features(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
) -> DataFrame:
    """One feature row per eligible customer with the churn label and filled defaults.

    Customer attributes are the current clean values (NULL for unknown
    customers). Every input is keyed by customer_id, so the joins line up
    on one hash partitioning.
    """
    return _joined_features(
        customer_history_stats(lines, cutoff),
        customer_preferences(lines, cutoff),
        category_breadth(lines, products, cutoff),
        churn_labels(lines, cutoff, horizon_days),
        customers,
        cutoff,
    )


def daily_activity(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sums per customer, order and day, from which the features of any day's start follow.

    One pass over the lines serves all cutoffs. A day ends with its last midnight, like
    the history before a cutoff; an order's lines lie in one day unless they name several.
    """
    known = lookup_join(lines, products, "product_id", columns=["product_id", "category"])
    day = F.to_date(F.col("order_timestamp") - F.expr("INTERVAL 1 SECOND")).alias("day")
    return known.groupBy("customer_id", "order_id", day, "channel", "payment_method").agg(
        *_line_sums(), F.sort_array(F.collect_set("category")).alias("categories")
    )


def _most_frequent(history_days: DataFrame, column: str, name: str) -> DataFrame:
    """The value on most lines of each customer; ties to the smallest."""
    counts = history_days.where(F.col(column).isNotNull()).groupBy("customer_id", column).agg(F.sum("n_lines").alias("n"))
    first = F.min(F.struct((-F.col("n")).alias("n"), F.col(column).alias("value")))["value"]
    return counts.groupBy("customer_id").agg(first.alias(name))


def features_at(
    activity: DataFrame, customers: DataFrame, day: str, horizon_days: int = DEFAULT_HORIZON_DAYS
) -> DataFrame:
    """``customer_features`` at the start of ``day``, from ``daily_activity`` instead of the lines."""
    start = F.lit(day).cast("date")
    before = activity.where(F.col("day") < start)
    sums = ["n_lines", "n_return_lines", "n_cancel_lines", "c_lines", "c_net", "c_margin", "c_qty", "c_disc"]
    per_order = before.groupBy("customer_id", "order_id").agg(
        *[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in ("c_net_max", "c_last")]
    )
    everyone = before.groupBy("customer_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("categories")))).alias("distinct_categories")
    )
    prefs = everyone.select("customer_id")
    for column, name, default in (
        ("channel", "primary_channel", DEFAULT_PRIMARY_CHANNEL),
        ("payment_method", "primary_payment", DEFAULT_PRIMARY_PAYMENT),
    ):
        prefs = prefs.join(_most_frequent(before, column, name), "customer_id", "left")
        prefs = prefs.withColumn(name, F.coalesce(name, F.lit(default)))
    after = activity.where((F.col("day") >= start) & (F.col("day") < F.date_add(start, horizon_days)) & (F.col("c_lines") > 0))
    active = after.select("customer_id").distinct().withColumn("active", F.lit(0))
    labels = everyone.select("customer_id").join(active, "customer_id", "left")
    labels = labels.select("customer_id", F.coalesce("active", F.lit(1)).alias(LABEL))
    cutoff = f"{day} 00:00:00"
    return _joined_features(_history_stats(per_order, cutoff), prefs, everyone, labels, customers, cutoff)


def _joined_features(
    stats: DataFrame, prefs: DataFrame, breadth: DataFrame, labels: DataFrame, customers: DataFrame, cutoff: str
) -> DataFrame:
    cut = _ts(cutoff)
    demo = customers.select(
        "customer_id", "acquisition_date", "age", "income_bracket", "region", "acquisition_channel", "loyalty_tier"
    )
    f = stats.join(prefs, "customer_id").join(breadth, "customer_id").join(labels, "customer_id")
    f = f.join(demo, "customer_id", "left")
    tenure = F.datediff(F.to_date(cut), F.col("acquisition_date")).cast("int")
    recency = F.coalesce(
        F.timestamp_diff("SECOND", F.col("last_completed_at"), cut) / 86400.0, tenure.cast("double")
    )
    spend = F.coalesce("total_net_spend", F.lit(0.0))
    profit = F.coalesce("total_gross_profit", F.lit(0.0))
    return f.select(
        "customer_id",
        "acquisition_date",
        "age",
        "income_bracket",
        "region",
        "acquisition_channel",
        "loyalty_tier",
        tenure.alias("tenure_days"),
        recency.cast("double").alias("recency_days"),
        F.coalesce("frequency", F.lit(1)).cast("int").alias("frequency"),
        spend.alias("total_net_spend"),
        F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
        F.coalesce("max_order_value", F.lit(0.0)).alias("max_order_value"),
        profit.alias("total_gross_profit"),
        F.coalesce("total_items", F.lit(1)).cast("int").alias("total_items"),
        F.coalesce("avg_items_per_order", F.lit(1.0)).alias("avg_items_per_order"),
        F.coalesce("avg_discount_received", F.lit(0.0)).alias("avg_discount_received"),
        F.coalesce("return_rate", F.lit(0.0)).alias("return_rate"),
        F.coalesce("cancellation_rate", F.lit(0.0)).alias("cancellation_rate"),
        F.coalesce("orders_last_30d", F.lit(0)).cast("int").alias("orders_last_30d"),
        F.coalesce("orders_last_90d", F.lit(0)).cast("int").alias("orders_last_90d"),
        "order_velocity_ratio",
        "primary_channel",
        "primary_payment",
        "distinct_categories",
        F.when(spend > 0, profit / spend).otherwise(F.lit(0.0)).alias("gross_margin_ratio"),
        LABEL,
    )


def check_features(features: DataFrame, low: float = 0.40, high: float = 0.98) -> DataFrame:
    """Sanity checks on a feature table, one row per check, plus the two class counts."""
    label = F.col(LABEL)
    ok = {
        "label_binary": label.isin(0, 1),
        "recency_non_negative": F.col("recency_days") >= 0,
        "frequency_at_least_one": F.col("frequency") >= 1,
        "spend_non_negative": (F.col("total_net_spend") >= 0) & (F.col("avg_order_value") >= 0),
        "velocity_order": F.col("orders_last_30d") <= F.col("orders_last_90d"),
        "velocity_finite": ~F.isnan("order_velocity_ratio")
        & (F.abs(F.col("order_velocity_ratio")) != F.lit(float("inf"))),
    }
    agg = features.agg(
        *[F.count_if(~F.coalesce(rule, F.lit(False))).alias(name) for name, rule in ok.items()],
        F.avg(label).alias("_rate"),
        F.count_if(label == 1).alias("churned"),
        F.count_if(label == 0).alias("retained"),
    )
    band_ok = F.coalesce((F.col("_rate") > low) & (F.col("_rate") < high), F.lit(False))
    agg = agg.withColumn("churn_rate_band", F.when(band_ok, 0).otherwise(1))
    names = list(ok) + ["churn_rate_band", "churned", "retained"]
    stack = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    rows = agg.selectExpr(f"stack({len(names)}, {stack}) AS (check, violations)")
    return rows.select(
        "check",
        "violations",
        F.when(F.col("check").isin("churned", "retained"), F.lit(True))
        .otherwise(F.col("violations") == 0)
        .alias("passed"),
    )
