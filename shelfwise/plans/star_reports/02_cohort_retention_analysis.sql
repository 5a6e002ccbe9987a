-- Customers of each first-purchase month who buy again in each of the next twelve months.
WITH active AS (
    SELECT DISTINCT f.customer_key, trunc(d.full_date, 'MM') AS active_month
    FROM fact_orders f
    JOIN dim_date d ON d.date_key = f.date_key
    WHERE f.order_status = 'Completed' AND f.customer_key IS NOT NULL
),
joined AS (
    SELECT customer_key, min(active_month) AS cohort FROM active GROUP BY customer_key
),
sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM joined GROUP BY cohort
),
came_back AS (
    SELECT j.cohort, CAST(months_between(a.active_month, j.cohort) AS INT) AS month_number, count(*) AS active_customers
    FROM active a
    JOIN joined j ON j.customer_key = a.customer_key
    GROUP BY 1, 2
)
SELECT date_format(r.cohort, 'yyyy-MM') AS cohort_month, s.cohort_size, r.month_number, r.active_customers,
       round(100 * r.active_customers / s.cohort_size, 2) AS retention_rate_pct
FROM came_back r
JOIN sizes s ON s.cohort = r.cohort
WHERE r.month_number <= 12
ORDER BY cohort_month, month_number
