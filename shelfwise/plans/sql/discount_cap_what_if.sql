-- Effect per month of a 20% cap on the discounts of Completed lines with known cost.
, capped AS (
    SELECT *, gross_revenue - CAST(round(gross_revenue * 0.20, 2) AS DECIMAL(18,2)) AS capped_net
    FROM clean_order_lines
    WHERE order_status = 'Completed' AND discount_percent > 0.20 AND unit_cost IS NOT NULL
), monthly AS (
    SELECT order_year_month, count(*) AS capped_lines, sum(net_revenue) AS net_revenue,
           sum(realized_gross_margin) AS gross_margin, sum(capped_net) AS capped_net_revenue,
           sum(capped_net - cogs) AS capped_gross_margin
    FROM capped GROUP BY 1
)
SELECT order_year_month, capped_lines, net_revenue, gross_margin, capped_net_revenue, capped_gross_margin,
       CASE WHEN capped_gross_margin > 0
            THEN CAST(capped_gross_margin - gross_margin AS DOUBLE) / CAST(capped_gross_margin AS DOUBLE) END AS break_even_loss
FROM monthly
