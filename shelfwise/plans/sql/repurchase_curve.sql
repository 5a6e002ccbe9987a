-- Share of first-time buyers who have bought again by each day after their first purchase.
, bought AS (
    SELECT DISTINCT customer_id, order_date FROM clean_order_lines WHERE order_status = 'Completed'
), buyers AS (
    SELECT date_diff('day', min(order_date), (SELECT max(order_date) FROM bought)) AS observed,
           date_diff('day', min(order_date), list_sort(list(order_date))[2]) AS gap
    FROM bought GROUP BY customer_id
), per_day AS (
    SELECT d.day, count(*) FILTER (observed >= d.day AND (gap IS NULL OR gap >= d.day)) AS at_risk,
           count(*) FILTER (gap = d.day) AS repurchased
    FROM range(1, 366) d(day), buyers GROUP BY d.day
)
SELECT CAST(day AS INTEGER) AS day, at_risk, repurchased,
       1 - product(CASE WHEN at_risk = 0 THEN 1 ELSE 1 - repurchased / at_risk END) OVER (ORDER BY day) AS repurchased_share
FROM per_day
