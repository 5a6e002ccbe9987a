-- uses: _churn_features
SELECT customer_id, churn_90d FROM labels
