-- One-row dashboard headline at line grain.
, head AS (
    SELECT CAST(COALESCE(sum(net_revenue) FILTER (WHERE order_status = 'Completed'), 0) AS DECIMAL(18,2)) AS net_revenue,
           CAST(COALESCE(sum(cogs) FILTER (WHERE order_status = 'Completed'), 0) AS DECIMAL(18,2)) AS cogs,
           count(*) FILTER (WHERE order_status = 'Completed') AS completed_lines,
           count(*) FILTER (WHERE is_return) AS returns, count(*) AS n
    FROM clean_order_lines
)
SELECT net_revenue, cogs, CAST(net_revenue - cogs AS DECIMAL(18,2)) AS gross_profit,
       100.0 * (net_revenue - cogs) / NULLIF(net_revenue, 0) AS gross_margin_pct, completed_lines,
       CAST(net_revenue AS DOUBLE) / NULLIF(completed_lines, 0) AS avg_line_value, 100.0 * returns / n AS return_rate_pct
FROM head
