-- Orders in H1 2025 on Web or Mobile App from Gold or Platinum customers in any clean region.
SELECT f.order_id, f.order_key, f.customer_key, f.channel_key, f.date_key, f.order_status, f.net_amount, f.gross_margin
FROM fact_orders f
JOIN dim_channel ch USING (channel_key)
JOIN dim_customer c USING (customer_key)
WHERE f.date_key BETWEEN 20250101 AND 20250630
  AND ch.channel_name IN ('Web', 'Mobile App')
  AND c.loyalty_tier IN ('Gold', 'Platinum')
