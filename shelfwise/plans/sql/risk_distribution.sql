-- uses: _churn_features
, dims AS (
    SELECT 'risk_tier' AS dimension, risk_tier AS value, total_net_spend FROM prescribed
    UNION ALL SELECT 'prescribed_action', prescribed_action, total_net_spend FROM prescribed
)
SELECT dimension, value, count(*) AS customers,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share_pct,
       sum(total_net_spend) AS total_net_spend
FROM dims GROUP BY 1, 2
