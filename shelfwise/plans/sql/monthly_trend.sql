-- Completed revenue, profit and margin per month with any order.
, monthly AS (
    SELECT d.year_month,
           CAST(COALESCE(sum(f.net_amount) FILTER (WHERE f.order_status = 'Completed'), 0) AS DECIMAL(18,2)) AS net_revenue,
           CAST(COALESCE(sum(f.gross_margin) FILTER (WHERE f.order_status = 'Completed'), 0) AS DECIMAL(18,2)) AS gross_profit
    FROM fact_orders f JOIN dim_date d USING (date_key) GROUP BY 1
)
SELECT year_month, net_revenue, gross_profit,
       sign(100.0 * gross_profit / NULLIF(net_revenue, 0)) * floor(abs(100.0 * gross_profit / NULLIF(net_revenue, 0)) * 100 + 0.5) / 100 AS gross_margin_pct
FROM monthly
