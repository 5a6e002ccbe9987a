-- uses: _churn_features
, per_score AS (
    SELECT churn_probability AS score, count(*) FILTER (WHERE churn_90d = 1) AS pos, count(*) FILTER (WHERE churn_90d = 0) AS neg
    FROM stand_in GROUP BY 1
), run AS (
    SELECT *, sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_pos,
           sum(pos + neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_n,
           sum(pos) OVER () AS tot_pos, sum(neg) OVER () AS tot_neg
    FROM per_score
)
SELECT CAST(max(tot_pos) AS BIGINT) AS positives, CAST(max(tot_neg) AS BIGINT) AS negatives,
       CASE WHEN max(tot_pos) > 0 AND max(tot_neg) > 0
            THEN sum(pos * (tot_neg - (cum_n - cum_pos) + 0.5 * neg)) / (max(tot_pos) * max(tot_neg)) END AS roc_auc,
       CASE WHEN max(tot_pos) > 0 AND max(tot_neg) > 0 THEN sum(pos / tot_pos * (cum_pos / cum_n)) END AS average_precision
FROM run
