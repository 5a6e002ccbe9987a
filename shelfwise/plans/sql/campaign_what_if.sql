-- uses: _churn_features
SELECT 0.13 AS threshold, count(*) FILTER (WHERE churn_probability >= 0.13) AS targeted,
       100.0 * count(*) FILTER (WHERE churn_probability >= 0.13) / count(*) AS targeted_pct,
       count(*) FILTER (WHERE churn_probability >= 0.13) * 15.0 AS campaign_cost,
       count(*) FILTER (WHERE churn_probability >= 0.13) * 42.0 AS expected_saved_margin,
       count(*) FILTER (WHERE churn_probability >= 0.13) * 42.0 - count(*) FILTER (WHERE churn_probability >= 0.13) * 15.0 AS net_return
FROM prescribed
