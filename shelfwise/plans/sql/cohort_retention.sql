-- Monthly cohort retention over Completed orders of known customers.
, active AS (
    SELECT DISTINCT customer_key, CAST(date_key / 10000 AS INTEGER) * 12 + CAST(date_key / 100 AS INTEGER) % 100 AS month_index,
           strftime(strptime(CAST(date_key AS VARCHAR), '%Y%m%d'), '%Y-%m') AS year_month
    FROM fact_orders WHERE order_status = 'Completed' AND customer_key IS NOT NULL
), cohorts AS (
    SELECT customer_key, min(month_index) AS cohort_index, min(year_month) AS cohort_month FROM active GROUP BY 1
), activity AS (
    SELECT c.cohort_month, a.month_index - c.cohort_index AS month_number, a.customer_key
    FROM active a JOIN cohorts c USING (customer_key)
), sizes AS (
    SELECT cohort_month, count(*) AS initial_cohort_size FROM cohorts GROUP BY 1
)
SELECT a.cohort_month, s.initial_cohort_size, CAST(a.month_number AS INTEGER) AS month_number,
       count(*) AS active_customers,
       floor(100.0 * count(*) / s.initial_cohort_size * 100 + 0.5) / 100 AS retention_rate_pct
FROM activity a JOIN sizes s USING (cohort_month)
WHERE a.month_number BETWEEN 0 AND 12
GROUP BY a.cohort_month, s.initial_cohort_size, a.month_number
