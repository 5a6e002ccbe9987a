-- uses: _churn_features
, thresholds AS (SELECT k, k / 100.0 AS t FROM range(5, 96) r(k))
, counts AS (
    SELECT t.t AS threshold,
           count(s.customer_id) FILTER (WHERE s.churn_90d = 1) AS tp,
           count(s.customer_id) FILTER (WHERE s.churn_90d = 0) AS fp,
           (SELECT count(*) FROM stand_in WHERE churn_90d = 1) AS P
    FROM thresholds t LEFT JOIN stand_in s ON s.churn_probability >= t.t GROUP BY 1
)
, curve AS (
SELECT threshold, tp, fp, tp * 42.0 - (tp + fp) * 15.0 AS profit,
       COALESCE(CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0), 0) AS precision,
       COALESCE(CAST(tp AS DOUBLE) / NULLIF(P, 0), 0) AS recall,
       COALESCE(2.0 * tp / NULLIF(2 * tp + fp + (P - tp), 0), 0) AS f1
FROM counts
), best AS (
    SELECT * FROM curve ORDER BY profit DESC, threshold LIMIT 1
)
SELECT b.threshold AS best_threshold, b.profit AS max_profit, (SELECT profit FROM curve WHERE threshold = 0.5) AS profit_at_0_5,
       5.0 AS scale, b.profit * 5 AS scaled_profit, (b.profit - (SELECT profit FROM curve WHERE threshold = 0.5)) * 5 AS lift,
       b.precision, b.recall, b.f1
FROM best b
