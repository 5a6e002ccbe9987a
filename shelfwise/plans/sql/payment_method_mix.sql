-- Orders, return rate and Completed revenue per order month and payment method.
SELECT order_year_month, payment_method,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (order_status = 'Completed') AS completed_orders,
       count(DISTINCT order_id) FILTER (is_return) AS returned_orders,
       count(DISTINCT order_id) FILTER (is_return) / count(DISTINCT order_id) AS return_rate,
       CAST(sum(realized_net_revenue) AS DECIMAL(18,2)) AS net_revenue
FROM clean_order_lines GROUP BY 1, 2
