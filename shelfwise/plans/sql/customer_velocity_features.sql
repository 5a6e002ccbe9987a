-- uses: _churn_features
SELECT customer_id, CAST(o30 AS INTEGER) AS orders_last_30d, CAST(o90 AS INTEGER) AS orders_last_90d,
       o30 / (o90 / 3.0 + 0.1) AS order_velocity_ratio
FROM stats
