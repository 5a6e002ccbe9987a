-- SKU count, revenue share, profit, margin rate and mean erosion per ABC class.
, sales AS (
    SELECT i.product_key, CAST(sum(i.quantity) AS BIGINT) AS total_units_sold,
           CAST(sum(i.net_revenue) AS DECIMAL(18,2)) AS net_revenue,
           CAST(sum(i.gross_profit) AS DECIMAL(18,2)) AS realized_gross_profit
    FROM fact_order_items i WHERE i.order_status = 'Completed' AND i.product_key IS NOT NULL GROUP BY 1
), joined AS (
    SELECT p.product_id, p.product_name, p.category, p.subcategory, s.total_units_sold, s.net_revenue,
           s.realized_gross_profit, CAST(p.standard_margin_rate * 100 AS DOUBLE) AS target_margin_pct,
           sign(100.0 * s.realized_gross_profit / NULLIF(s.net_revenue, 0)) * floor(abs(100.0 * s.realized_gross_profit / NULLIF(s.net_revenue, 0)) * 100 + 0.5) / 100 AS realized_margin_pct,
           100.0 * sum(s.net_revenue) OVER (ORDER BY s.net_revenue DESC, p.product_id ROWS UNBOUNDED PRECEDING) / sum(s.net_revenue) OVER () AS cum_rev,
           100.0 * sum(s.realized_gross_profit) OVER (ORDER BY s.realized_gross_profit DESC, p.product_id ROWS UNBOUNDED PRECEDING) / sum(s.realized_gross_profit) OVER () AS cum_profit
    FROM sales s JOIN dim_product p USING (product_key)
)
, pareto AS (
SELECT product_id, product_name, category, subcategory, total_units_sold, net_revenue, realized_gross_profit,
       realized_margin_pct, target_margin_pct,
       sign(realized_margin_pct - target_margin_pct) * floor(abs(realized_margin_pct - target_margin_pct) * 100 + 0.5) / 100 AS margin_variance_pts,
       sign(cum_rev) * floor(abs(cum_rev) * 100 + 0.5) / 100 AS cumulative_revenue_pct,
       sign(cum_profit) * floor(abs(cum_profit) * 100 + 0.5) / 100 AS cumulative_profit_pct,
       CASE WHEN cum_rev <= 80 THEN 'Class A (Top 80% Revenue)' WHEN cum_rev <= 95 THEN 'Class B (Next 15% Revenue)'
            ELSE 'Class C (Long Tail 5%)' END AS abc_revenue_class
FROM joined
), cls AS (
    SELECT abc_revenue_class, count(*) AS sku_count, CAST(sum(net_revenue) AS DECIMAL(18,2)) AS class_total_revenue,
           CAST(sum(realized_gross_profit) AS DECIMAL(18,2)) AS class_total_profit, avg(margin_variance_pts) AS erosion
    FROM pareto GROUP BY 1
)
SELECT abc_revenue_class, sku_count, class_total_revenue,
       floor(100.0 * class_total_revenue / sum(class_total_revenue) OVER () * 100 + 0.5) / 100 AS revenue_share_pct,
       class_total_profit,
       sign(100.0 * class_total_profit / NULLIF(class_total_revenue, 0)) * floor(abs(100.0 * class_total_profit / NULLIF(class_total_revenue, 0)) * 100 + 0.5) / 100 AS class_margin_rate_pct,
       sign(erosion) * floor(abs(erosion) * 100 + 0.5) / 100 AS avg_margin_erosion_points
FROM cls
