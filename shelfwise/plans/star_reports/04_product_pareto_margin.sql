-- Products by share of revenue: A makes the first 80%, B the next 15%, C the rest.
-- The running total is ordered in one task, over one row per sold product.
WITH sales AS (
    SELECT p.product_id, sum(i.net_revenue) AS net_revenue, sum(i.gross_profit) AS gross_profit
    FROM fact_order_items i
    JOIN dim_product p ON p.product_key = i.product_key
    WHERE i.order_status = 'Completed'
    GROUP BY p.product_id
),
running AS (
    SELECT *, try_divide(
               sum(net_revenue) OVER (ORDER BY net_revenue DESC, product_id ROWS UNBOUNDED PRECEDING),
               sum(net_revenue) OVER ()) AS revenue_share
    FROM sales
)
SELECT CASE WHEN revenue_share <= 0.80 THEN 'Class A (Top 80% Revenue)'
            WHEN revenue_share <= 0.95 THEN 'Class B (Next 15% Revenue)'
            ELSE 'Class C (Long Tail 5%)' END AS abc_revenue_class,
       count(*) AS products,
       sum(net_revenue) AS net_revenue,
       sum(gross_profit) AS gross_profit,
       round(100 * try_divide(sum(gross_profit), sum(net_revenue)), 2) AS margin_rate_pct
FROM running
GROUP BY 1
ORDER BY 1
