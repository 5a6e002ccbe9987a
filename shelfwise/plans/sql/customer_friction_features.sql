-- uses: _churn_features
SELECT customer_id, CAST(rets AS DOUBLE) / orders AS return_rate, CAST(cans AS DOUBLE) / orders AS cancellation_rate FROM stats
