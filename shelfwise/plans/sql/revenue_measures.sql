-- BI revenue measures per month (fractions, 0 on a zero denominator).
, m AS (
    SELECT d.year_month, CAST(sum(f.gross_amount) AS DECIMAL(18,2)) AS g, CAST(sum(f.discount_amount) AS DECIMAL(18,2)) AS disc,
           CAST(COALESCE(sum(f.net_amount) FILTER (WHERE f.order_status = 'Completed'), 0) AS DECIMAL(18,2)) AS net,
           CAST(COALESCE(sum(f.cogs_amount) FILTER (WHERE f.order_status = 'Completed'), 0) AS DECIMAL(18,2)) AS cogs
    FROM fact_orders f JOIN dim_date d USING (date_key) GROUP BY 1
)
SELECT year_month, g AS total_gross_revenue, disc AS total_discounts,
       COALESCE(CAST(disc AS DOUBLE) / NULLIF(CAST(g AS DOUBLE), 0), 0) AS effective_discount,
       net AS net_revenue, cogs AS total_cogs, CAST(net - cogs AS DECIMAL(18,2)) AS gross_profit,
       COALESCE(CAST(net - cogs AS DOUBLE) / NULLIF(CAST(net AS DOUBLE), 0), 0) AS gross_margin
FROM m
