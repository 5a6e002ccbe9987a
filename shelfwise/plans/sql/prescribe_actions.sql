-- uses: _churn_features
SELECT customer_id, loyalty_tier, total_net_spend, churn_probability, risk_tier, prescribed_action FROM prescribed
