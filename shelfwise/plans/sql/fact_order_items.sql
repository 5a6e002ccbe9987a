-- Line fact with item keys in (order_id, product_id, remaining columns) order.
, keyed AS (
    SELECT l.*, row_number() OVER (ORDER BY l.order_id NULLS FIRST, l.product_id NULLS FIRST, l.customer_id NULLS FIRST,
           l.order_timestamp NULLS FIRST, l.channel NULLS FIRST, l.payment_method NULLS FIRST, l.quantity NULLS FIRST,
           l.unit_price NULLS FIRST, l.discount_percent NULLS FIRST, l.shipping_cost NULLS FIRST, l.order_status NULLS FIRST,
           l.delivery_days NULLS FIRST, l.is_return NULLS FIRST, l.unit_cost NULLS FIRST) AS item_key
    FROM clean_order_lines l
)
SELECT k.item_key, f.order_key, k.order_id, c.customer_key, p.product_key,
       CAST(strftime(k.order_date, '%Y%m%d') AS INTEGER) AS date_key, ch.channel_key,
       k.quantity, k.unit_price, k.unit_cost, k.discount_percent, k.gross_revenue, k.discount_amount, k.net_revenue, k.cogs,
       CAST(k.net_revenue - k.cogs AS DECIMAL(18,2)) AS gross_profit, k.order_status, CAST(k.is_return AS INTEGER) AS is_returned
FROM keyed k
LEFT JOIN fact_orders f ON f.order_id = k.order_id
LEFT JOIN dim_customer c ON c.customer_id = k.customer_id
LEFT JOIN dim_product p ON p.product_id = k.product_id
LEFT JOIN dim_channel ch ON ch.channel_name = k.channel
