-- Yearly scorecard: orders by outcome, revenue, profit and growth over the year before.
WITH yearly AS (
    SELECT d.calendar_year,
           count(*) AS orders,
           count_if(f.order_status = 'Completed') AS completed_orders,
           count_if(f.order_status = 'Returned') AS returned_orders,
           count_if(f.order_status = 'Cancelled') AS cancelled_orders,
           sum(f.net_amount) FILTER (WHERE f.order_status = 'Completed') AS net_revenue,
           sum(f.gross_margin) FILTER (WHERE f.order_status = 'Completed') AS gross_profit
    FROM fact_orders f
    JOIN dim_date d ON d.date_key = f.date_key
    GROUP BY d.calendar_year
)
SELECT *,
       round(100 * try_divide(gross_profit, net_revenue), 2) AS gross_margin_pct,
       round(100 * (try_divide(net_revenue, lag(net_revenue) OVER (ORDER BY calendar_year)) - 1), 2) AS revenue_growth_pct
FROM yearly
ORDER BY calendar_year
