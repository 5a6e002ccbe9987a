-- All-time orders, Completed spend and margin, and first-order value per customer.
, per_customer AS (
    SELECT customer_key, count(*) AS total_orders,
           sum(net_amount) FILTER (WHERE order_status = 'Completed') AS spend,
           sum(gross_margin) FILTER (WHERE order_status = 'Completed') AS margin,
           min(order_timestamp) AS first_ts
    FROM fact_orders WHERE customer_key IS NOT NULL GROUP BY 1
), first_value AS (
    SELECT f.customer_key, avg(f.net_amount) AS first_amount
    FROM fact_orders f JOIN per_customer p ON f.customer_key = p.customer_key AND f.order_timestamp = p.first_ts
    WHERE f.order_status = 'Completed' GROUP BY 1
)
SELECT d.customer_id, d.acquisition_channel, d.acquisition_date, COALESCE(p.total_orders, 0) AS total_orders,
       CAST(COALESCE(p.spend, 0) AS DECIMAL(18,2)) AS total_spend, CAST(COALESCE(p.margin, 0) AS DECIMAL(18,2)) AS total_margin,
       p.first_ts AS first_order_timestamp, CAST(round(v.first_amount, 2) AS DECIMAL(18,2)) AS first_order_net_amount
FROM dim_customer d LEFT JOIN per_customer p USING (customer_key) LEFT JOIN first_value v USING (customer_key)
