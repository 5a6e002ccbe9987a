-- uses: _churn_features
SELECT customer_id, distinct_categories FROM breadth
