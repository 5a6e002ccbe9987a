-- Completed revenue per calendar month against the previous calendar month.
, months AS (SELECT DISTINCT year_month FROM dim_date)
, sales AS (
    SELECT d.year_month, CAST(sum(f.net_amount) AS DECIMAL(18,2)) AS rev
    FROM fact_orders f JOIN dim_date d USING (date_key) WHERE f.order_status = 'Completed' GROUP BY 1
), m AS (
    SELECT months.year_month, CAST(COALESCE(s.rev, 0) AS DECIMAL(18,2)) AS net_revenue,
           strftime(strptime(months.year_month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m') AS prev_month
    FROM months LEFT JOIN sales s USING (year_month)
)
SELECT m.year_month, m.net_revenue, CAST(COALESCE(s.rev, 0) AS DECIMAL(18,2)) AS prev_month_revenue,
       COALESCE(CAST(m.net_revenue - COALESCE(s.rev, 0) AS DOUBLE) / NULLIF(CAST(COALESCE(s.rev, 0) AS DOUBLE), 0), 0) AS mom_growth
FROM m LEFT JOIN sales s ON s.year_month = m.prev_month
