-- uses: _churn_features
SELECT count(*) AS customers_evaluated,
       count(*) FILTER (WHERE risk_tier IN ('Critical Risk', 'High Risk')) AS at_risk_customers,
       COALESCE(CAST(count(*) FILTER (WHERE risk_tier IN ('Critical Risk', 'High Risk')) AS DOUBLE) / NULLIF(count(*), 0), 0) AS at_risk_ratio,
       count(*) FILTER (WHERE risk_tier IN ('Critical Risk', 'High Risk')) * 27.0 AS expected_recoverable_margin
FROM prescribed
