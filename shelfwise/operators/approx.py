"""Approximate aggregates for dashboards at scale (sketches instead of exact sets)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import lookup_join

# Relative standard deviation of the HyperLogLog++ distinct-count sketch. At
# 1% the 5% error budget sits five standard deviations out.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy, i.e. 0.01%
# of the group, inside a 0.5% budget.
QUANTILE_ACCURACY = 10000


def approx_monthly_active_customers(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct buying customers (any status, and Completed) per month."""
    done = F.col("order_status") == "Completed"
    return lines.groupBy("order_year_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_estimate"),
        F.approx_count_distinct(F.when(done, F.col("customer_id")), rsd)
        .cast("double")
        .alias("completed_customers_estimate"),
    ).orderBy("order_year_month")


def approx_order_value_quantiles(
    orders: DataFrame, dim_chan: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quartiles and 90th percentile of Completed order value per channel."""
    done = orders.filter(F.col("order_status") == "Completed")
    joined = lookup_join(done, dim_chan, "channel_key", columns=["channel_key", "channel_name"])
    qs = F.percentile_approx(F.col("net_amount").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = joined.groupBy("channel_name").agg(F.count(F.lit(1)).alias("orders"), qs.alias("_q"))
    return agg.select(
        "channel_name",
        F.col("orders").cast("long"),
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    ).orderBy("channel_name")
