-- uses: _churn_features
SELECT customer_id, frequency, total_net_spend, avg_order_value, max_order_value, total_gross_profit, total_items,
       avg_items_per_order, avg_discount_received
FROM churn_features JOIN stats USING (customer_id) WHERE stats.c_lines > 0
