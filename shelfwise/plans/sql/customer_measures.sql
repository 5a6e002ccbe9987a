-- BI customer measures per quarter and loyalty tier.
, per AS (
    SELECT d.calendar_year, d.calendar_quarter, c.loyalty_tier, f.customer_key,
           count(DISTINCT f.order_id) AS n, sum(f.net_amount) AS rev
    FROM fact_orders f JOIN dim_date d USING (date_key) JOIN dim_customer c USING (customer_key)
    WHERE f.order_status = 'Completed' GROUP BY 1, 2, 3, 4
)
SELECT CAST(calendar_year AS INTEGER) AS calendar_year, CAST(calendar_quarter AS INTEGER) AS calendar_quarter, loyalty_tier,
       count(*) AS active_customers, CAST(sum(rev) AS DECIMAL(18,2)) AS net_revenue,
       COALESCE(CAST(sum(rev) AS DOUBLE) / NULLIF(count(*), 0), 0) AS arpu,
       count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       COALESCE(CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / NULLIF(count(*), 0), 0) AS repeat_rate,
       COALESCE(avg(CAST(rev AS DOUBLE)), 0) AS clv_historical
FROM per GROUP BY 1, 2, 3
