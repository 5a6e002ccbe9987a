-- BI order measures per month and channel.
SELECT d.year_month, ch.channel_name, count(DISTINCT f.order_id) AS total_orders,
       count(DISTINCT f.order_id) FILTER (WHERE f.order_status = 'Completed') AS completed_orders,
       count(DISTINCT f.order_id) FILTER (WHERE f.is_returned = 1) AS returned_orders,
       COALESCE(CAST(count(DISTINCT f.order_id) FILTER (WHERE f.is_returned = 1) AS DOUBLE) / NULLIF(count(DISTINCT f.order_id), 0), 0) AS return_rate,
       COALESCE(CAST(sum(f.net_amount) FILTER (WHERE f.order_status = 'Completed') AS DOUBLE)
                / NULLIF(count(DISTINCT f.order_id) FILTER (WHERE f.order_status = 'Completed'), 0), 0) AS average_order_value,
       avg(f.delivery_days) FILTER (WHERE f.order_status = 'Completed') AS avg_delivery_days
FROM fact_orders f JOIN dim_date d USING (date_key) LEFT JOIN dim_channel ch USING (channel_key)
GROUP BY 1, 2
