-- Cohort x month retention matrix (1 decimal) for cohorts up to 2025-06.
, active AS (
    SELECT DISTINCT customer_key, CAST(date_key / 10000 AS INTEGER) * 12 + CAST(date_key / 100 AS INTEGER) % 100 AS month_index,
           strftime(strptime(CAST(date_key AS VARCHAR), '%Y%m%d'), '%Y-%m') AS year_month
    FROM fact_orders WHERE order_status = 'Completed' AND customer_key IS NOT NULL
), cohorts AS (
    SELECT customer_key, min(month_index) AS cohort_index, min(year_month) AS cohort_month FROM active GROUP BY 1
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1
), cells AS (
    SELECT c.cohort_month, a.month_index - c.cohort_index AS m, count(*) AS n
    FROM active a JOIN cohorts c USING (customer_key) GROUP BY 1, 2
), pct AS (
    SELECT cells.cohort_month, m, floor(100.0 * n / s.cohort_size * 10 + 0.5) / 10 AS v
    FROM cells JOIN sizes s USING (cohort_month)
)
SELECT s.cohort_month, s.cohort_size,
       max(v) FILTER (WHERE m = 0) AS m0, max(v) FILTER (WHERE m = 1) AS m1, max(v) FILTER (WHERE m = 2) AS m2,
       max(v) FILTER (WHERE m = 3) AS m3, max(v) FILTER (WHERE m = 4) AS m4, max(v) FILTER (WHERE m = 5) AS m5,
       max(v) FILTER (WHERE m = 6) AS m6, max(v) FILTER (WHERE m = 7) AS m7, max(v) FILTER (WHERE m = 8) AS m8,
       max(v) FILTER (WHERE m = 9) AS m9, max(v) FILTER (WHERE m = 10) AS m10, max(v) FILTER (WHERE m = 11) AS m11,
       max(v) FILTER (WHERE m = 12) AS m12
FROM sizes s LEFT JOIN pct p USING (cohort_month)
WHERE s.cohort_month <= '2025-06'
GROUP BY s.cohort_month, s.cohort_size
