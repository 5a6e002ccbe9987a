-- Completed revenue, realized margin and margin % per category.
SELECT p.category, CAST(sum(l.net_revenue) AS DECIMAL(18,2)) AS net_revenue,
       CAST(sum(l.realized_gross_margin) AS DECIMAL(18,2)) AS gross_margin,
       100.0 * sum(l.realized_gross_margin) / NULLIF(sum(l.net_revenue), 0) AS margin_pct
FROM clean_order_lines l JOIN clean_products p USING (product_id)
WHERE l.order_status = 'Completed' GROUP BY 1
