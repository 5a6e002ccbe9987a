-- Effective discount, realized margin and order count per category.
SELECT p.category,
       COALESCE(CAST(sum(i.discount_amount) AS DOUBLE) / NULLIF(CAST(sum(i.gross_revenue) AS DOUBLE), 0), 0) AS effective_discount,
       COALESCE(CAST(sum(i.gross_profit) FILTER (WHERE i.order_status = 'Completed') AS DOUBLE)
                / NULLIF(CAST(sum(i.net_revenue) FILTER (WHERE i.order_status = 'Completed') AS DOUBLE), 0), 0) AS gross_margin,
       count(DISTINCT i.order_id) AS total_orders
FROM fact_order_items i JOIN dim_product p USING (product_key)
GROUP BY 1
