"""Approximate reports stay inside their error budgets against exact answers."""

import math
import os

from pyspark.sql import functions as F

from shelfwise.plans import reports
from shelfwise.plans.model import RetailModel


def test_approx_reports_within_budget(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    m = RetailModel.from_folder(spark, folder)
    est = {r[0]: r for r in reports.approx_monthly_active_customers(spark, folder).collect()}
    done = F.col("order_status") == "Completed"
    exact = m.lines.groupBy("order_year_month").agg(
        F.countDistinct("customer_id"), F.countDistinct(F.when(done, F.col("customer_id")))
    )
    for month, a, c in exact.collect():
        assert abs(est[month][1] - a) <= 0.05 * a
        assert abs(est[month][2] - c) <= 0.05 * max(c, 1)

    values = {
        r[0]: r[1]
        for r in m.orders.filter(done)
        .join(m.dim_channel, "channel_key", "left")
        .groupBy("channel_name")
        .agg(F.sort_array(F.collect_list(F.col("net_amount").cast("double"))))
        .collect()
    }
    for row in reports.approx_order_value_quantiles(spark, folder).collect():
        ordered = values[row["channel_name"]]
        n = len(ordered)
        assert row["orders"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            ranks = [i + 1 for i, x in enumerate(ordered) if x == row[col]]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= math.floor(0.005 * n)
