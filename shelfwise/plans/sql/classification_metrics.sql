-- uses: _churn_features
, cm AS (
    SELECT count(*) FILTER (WHERE churn_probability < 0.5 AND churn_90d = 0) AS tn,
           count(*) FILTER (WHERE churn_probability >= 0.5 AND churn_90d = 0) AS fp,
           count(*) FILTER (WHERE churn_probability < 0.5 AND churn_90d = 1) AS fn,
           count(*) FILTER (WHERE churn_probability >= 0.5 AND churn_90d = 1) AS tp,
           avg(pow(churn_probability - churn_90d, 2)) AS brier
    FROM stand_in
)
SELECT 0.5 AS threshold, tn, fp, fn, tp,
       COALESCE(CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0), 0) AS precision,
       COALESCE(CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0), 0) AS recall,
       COALESCE(2.0 * tp / NULLIF(2 * tp + fp + fn, 0), 0) AS f1, brier
FROM cm
