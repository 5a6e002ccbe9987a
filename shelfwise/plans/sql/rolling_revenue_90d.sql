-- Completed revenue in the 90 days ending on each calendar date.
, daily AS (
    SELECT date_key, sum(net_amount) AS rev FROM fact_orders WHERE order_status = 'Completed' GROUP BY 1
)
SELECT d.full_date,
       CAST(COALESCE(sum(x.rev) OVER (ORDER BY d.full_date RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW), 0) AS DECIMAL(18,2)) AS rolling_net_revenue
FROM dim_date d LEFT JOIN daily x USING (date_key)
