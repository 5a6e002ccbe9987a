-- Completed revenue and its share per canonical channel.
SELECT channel, CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue,
       100.0 * sum(net_revenue) / sum(sum(net_revenue)) OVER () AS revenue_share_pct
FROM clean_order_lines WHERE order_status = 'Completed' GROUP BY channel
