-- Yearly scorecard with growth on the previous row.
, yearly AS (
    SELECT CAST(date_key / 10000 AS INTEGER) AS calendar_year,
           count(*) AS total_orders_placed,
           count(*) FILTER (WHERE order_status = 'Completed') AS completed_orders,
           count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders,
           count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
           count(DISTINCT customer_key) AS active_purchasers,
           CAST(sum(gross_amount) AS DECIMAL(18,2)) AS gross_merchandise_value,
           CAST(sum(discount_amount) AS DECIMAL(18,2)) AS total_discounts,
           CAST(COALESCE(sum(net_amount) FILTER (WHERE order_status = 'Completed'), 0) AS DECIMAL(18,2)) AS net_revenue,
           CAST(COALESCE(sum(cogs_amount) FILTER (WHERE order_status = 'Completed'), 0) AS DECIMAL(18,2)) AS cogs,
           CAST(COALESCE(sum(gross_margin) FILTER (WHERE order_status = 'Completed'), 0) AS DECIMAL(18,2)) AS gross_profit,
           CAST(sum(item_count) AS BIGINT) AS total_units_ordered,
           avg(net_amount) FILTER (WHERE order_status = 'Completed') AS aov_raw,
           avg(delivery_days) FILTER (WHERE order_status = 'Completed') AS delivery_raw
    FROM fact_orders GROUP BY 1
),
growth AS (
    SELECT *, lag(net_revenue) OVER (ORDER BY calendar_year) AS prev_rev,
           lag(completed_orders) OVER (ORDER BY calendar_year) AS prev_orders
    FROM yearly
)
SELECT calendar_year, total_orders_placed, completed_orders, returned_orders, cancelled_orders, active_purchasers,
       gross_merchandise_value, total_discounts, net_revenue, cogs, gross_profit, total_units_ordered,
       sign(100.0 * gross_profit / NULLIF(net_revenue, 0)) * floor(abs(100.0 * gross_profit / NULLIF(net_revenue, 0)) * 100 + 0.5) / 100 AS gross_margin_pct,
       CAST(round(aov_raw, 2) AS DOUBLE) AS aov,
       sign(net_revenue / NULLIF(active_purchasers, 0)) * floor(abs(CAST(net_revenue AS DOUBLE) / NULLIF(active_purchasers, 0)) * 100 + 0.5) / 100 AS arpu,
       floor(100.0 * returned_orders / total_orders_placed * 100 + 0.5) / 100 AS return_rate_pct,
       floor(100.0 * cancelled_orders / total_orders_placed * 100 + 0.5) / 100 AS cancellation_rate_pct,
       floor(delivery_raw * 10 + 0.5) / 10 AS avg_delivery_days,
       sign(100.0 * (net_revenue - prev_rev) / NULLIF(prev_rev, 0)) * floor(abs(100.0 * (net_revenue - prev_rev) / NULLIF(prev_rev, 0)) * 100 + 0.5) / 100 AS yoy_net_revenue_growth_pct,
       sign(100.0 * (completed_orders - prev_orders) / NULLIF(prev_orders, 0)) * floor(abs(100.0 * (completed_orders - prev_orders) / NULLIF(prev_orders, 0)) * 100 + 0.5) / 100 AS yoy_order_volume_growth_pct
FROM growth ORDER BY calendar_year
