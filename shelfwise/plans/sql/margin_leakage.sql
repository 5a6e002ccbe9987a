-- Target versus realized margin and return rate per SKU; erosion above 5 points flagged.
, per AS (
    SELECT p.product_id, p.product_name, p.category, CAST(p.standard_margin_rate * 100 AS DOUBLE) AS target,
           100.0 * CAST(sum(i.gross_profit) FILTER (WHERE i.order_status = 'Completed') AS DOUBLE)
                 / NULLIF(CAST(sum(i.net_revenue) FILTER (WHERE i.order_status = 'Completed') AS DOUBLE), 0) AS realized,
           100.0 * count(*) FILTER (WHERE i.is_returned = 1) / count(*) AS return_rate_pct
    FROM fact_order_items i JOIN dim_product p USING (product_key) GROUP BY 1, 2, 3, 4
)
SELECT product_id, product_name, category, target AS standard_margin_rate_pct, realized AS realized_margin_pct,
       target - realized AS margin_erosion_pts, return_rate_pct, COALESCE(target - realized > 5, false) AS erosion_alert
FROM per
