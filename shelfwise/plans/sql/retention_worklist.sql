-- uses: _churn_features
SELECT customer_id, loyalty_tier, region, recency_days, frequency, total_net_spend, churn_probability, risk_tier, prescribed_action
FROM prescribed ORDER BY customer_id LIMIT 100
