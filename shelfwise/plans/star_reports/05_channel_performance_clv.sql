-- Conversion, repeat purchases and lifetime value per acquisition channel.
WITH per_customer AS (
    SELECT customer_key, count(*) AS orders,
           sum(net_amount) FILTER (WHERE order_status = 'Completed') AS revenue,
           sum(gross_margin) FILTER (WHERE order_status = 'Completed') AS profit
    FROM fact_orders
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key
)
SELECT c.acquisition_channel,
       count(*) AS customers,
       count(p.customer_key) AS buyers,
       count_if(p.orders >= 2) AS repeat_buyers,
       coalesce(sum(p.revenue), 0) AS lifetime_revenue,
       coalesce(sum(p.profit), 0) AS lifetime_profit,
       round(coalesce(sum(p.revenue), 0) / count(*), 2) AS revenue_per_customer
FROM dim_customer c
LEFT JOIN per_customer p ON p.customer_key = c.customer_key
GROUP BY c.acquisition_channel
ORDER BY c.acquisition_channel
