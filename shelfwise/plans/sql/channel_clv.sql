-- Conversion, repeat rate, lifetime value and margin per acquisition channel.
, per_customer AS (
    SELECT customer_key, count(*) AS total_orders,
           sum(net_amount) FILTER (WHERE order_status = 'Completed') AS spend,
           sum(gross_margin) FILTER (WHERE order_status = 'Completed') AS margin,
           min(order_timestamp) AS first_ts
    FROM fact_orders WHERE customer_key IS NOT NULL GROUP BY 1
), first_value AS (
    SELECT f.customer_key, avg(f.net_amount) AS first_amount
    FROM fact_orders f JOIN per_customer p ON f.customer_key = p.customer_key AND f.order_timestamp = p.first_ts
    WHERE f.order_status = 'Completed' GROUP BY 1
)
, clv AS (
SELECT d.customer_id, d.acquisition_channel, d.acquisition_date, COALESCE(p.total_orders, 0) AS total_orders,
       CAST(COALESCE(p.spend, 0) AS DECIMAL(18,2)) AS total_spend, CAST(COALESCE(p.margin, 0) AS DECIMAL(18,2)) AS total_margin,
       p.first_ts AS first_order_timestamp, v.first_amount AS first_exact
FROM dim_customer d LEFT JOIN per_customer p USING (customer_key) LEFT JOIN first_value v USING (customer_key)
)
SELECT acquisition_channel, count(*) AS acquired_customers,
       count(*) FILTER (WHERE total_orders >= 1) AS converting_customers,
       floor(100.0 * count(*) FILTER (WHERE total_orders >= 1) / count(*) * 100 + 0.5) / 100 AS conversion_rate_pct,
       count(*) FILTER (WHERE total_orders >= 2) AS repeat_customers,
       floor(100.0 * count(*) FILTER (WHERE total_orders >= 2) / NULLIF(count(*) FILTER (WHERE total_orders >= 1), 0) * 100 + 0.5) / 100 AS repeat_purchase_rate_pct,
       CAST(sum(total_spend) AS DECIMAL(18,2)) AS total_revenue, CAST(sum(total_margin) AS DECIMAL(18,2)) AS total_gross_profit,
       floor(avg(CAST(first_exact AS DOUBLE)) * 100 + 0.5) / 100 AS avg_first_order_value,
       CAST(round(avg(total_spend), 2) AS DOUBLE) AS avg_clv_revenue,
       CAST(round(avg(total_margin), 2) AS DOUBLE) AS avg_clv_profit,
       sign(100.0 * sum(total_margin) / NULLIF(sum(total_spend), 0)) * floor(abs(100.0 * sum(total_margin) / NULLIF(sum(total_spend), 0)) * 100 + 0.5) / 100 AS channel_margin_rate_pct
FROM clv GROUP BY 1
