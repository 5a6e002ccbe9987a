-- SKU rank share against cumulative revenue share; first SKU at or above 80% marked.
, sales AS (
    SELECT p.product_id, p.category, CAST(sum(i.net_revenue) AS DECIMAL(18,2)) AS sku_net_revenue
    FROM fact_order_items i JOIN dim_product p USING (product_key)
    WHERE i.order_status = 'Completed' GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY sku_net_revenue DESC, product_id) AS sku_rank,
           100.0 * sum(sku_net_revenue) OVER (ORDER BY sku_net_revenue DESC, product_id ROWS UNBOUNDED PRECEDING) / sum(sku_net_revenue) OVER () AS cumulative_revenue_pct,
           count(*) OVER () AS n
    FROM sales
)
SELECT product_id, category, sku_net_revenue, sku_rank, 100.0 * sku_rank / n AS sku_rank_pct, cumulative_revenue_pct,
       sku_rank = (SELECT min(sku_rank) FROM ranked WHERE cumulative_revenue_pct >= 80) AS is_cut_point
FROM ranked
