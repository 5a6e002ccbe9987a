-- uses: _churn_features
, rfm_base AS (
    SELECT customer_key, max(order_timestamp) AS last_ts, count(*) AS frequency, sum(net_amount) AS monetary
    FROM fact_orders WHERE order_status = 'Completed' AND customer_key IS NOT NULL GROUP BY 1
), rfm_rec AS (
    SELECT d.customer_id, b.frequency, b.monetary,
           sign(epoch(TIMESTAMP '2025-12-31 00:00:00') - epoch(b.last_ts)) * floor(abs(epoch(TIMESTAMP '2025-12-31 00:00:00') - epoch(b.last_ts)) / 86400.0 + 0.5) AS recency_days
    FROM rfm_base b JOIN dim_customer d USING (customer_key)
), rfm AS (
    SELECT customer_id, ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS r,
           ntile(5) OVER (ORDER BY frequency, customer_id) AS f, ntile(5) OVER (ORDER BY monetary, customer_id) AS m
    FROM rfm_rec
), clv AS (
    SELECT customer_key, count(*) AS total_orders,
           sum(net_amount) FILTER (WHERE order_status = 'Completed') AS spend,
           sum(gross_margin) FILTER (WHERE order_status = 'Completed') AS margin
    FROM fact_orders WHERE customer_key IS NOT NULL GROUP BY 1
), last_done AS (
    SELECT customer_id, max(order_timestamp) AS last_completed_order_at FROM clean_order_lines WHERE order_status = 'Completed' GROUP BY 1
)
SELECT d.customer_id, d.loyalty_tier, d.region, d.age_group, COALESCE(v.total_orders, 0) AS total_orders,
       CAST(COALESCE(v.spend, 0) AS DECIMAL(18,2)) AS total_spend, CAST(COALESCE(v.margin, 0) AS DECIMAL(18,2)) AS total_margin,
       CASE WHEN r.r IS NOT NULL THEN CAST(r.r AS VARCHAR) || CAST(r.f AS VARCHAR) || CAST(r.m AS VARCHAR) END AS rfm_code,
       CASE WHEN r.r IS NULL THEN NULL
            WHEN r.r >= 4 AND r.f >= 4 AND r.m >= 4 THEN 'Champions'
            WHEN r.r >= 3 AND r.f >= 3 AND r.m >= 3 THEN 'Loyal Customers'
            WHEN r.r >= 4 AND r.f <= 2 THEN 'Recent Customers'
            WHEN r.r >= 3 AND r.f >= 2 AND r.m >= 2 THEN 'Potential Loyalists'
            WHEN r.r = 3 AND r.f <= 2 THEN 'Promising'
            WHEN r.r <= 2 AND r.f >= 3 AND r.m >= 3 THEN 'At Risk (High Value)'
            WHEN r.r <= 2 AND r.f >= 2 THEN 'Customers Needing Attention'
            WHEN r.r <= 2 AND r.f <= 2 AND r.m <= 2 THEN 'Hibernating'
            ELSE 'Lost / Inactive' END AS customer_segment,
       ld.last_completed_order_at, l.churn_90d AS churned_90d
FROM dim_customer d
LEFT JOIN clv v USING (customer_key)
LEFT JOIN rfm r ON r.customer_id = d.customer_id
LEFT JOIN last_done ld ON ld.customer_id = d.customer_id
LEFT JOIN labels l ON l.customer_id = d.customer_id
