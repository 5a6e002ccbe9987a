-- Completed revenue drilled category -> region -> channel with subtotals.
, done AS (
    SELECT p.category, c.region, ch.channel_name, i.net_revenue
    FROM fact_order_items i
    LEFT JOIN dim_product p USING (product_key)
    LEFT JOIN dim_customer c USING (customer_key)
    LEFT JOIN dim_channel ch USING (channel_key)
    WHERE i.order_status = 'Completed'
)
SELECT 3 AS level, category, region, channel_name, CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue FROM done GROUP BY 2, 3, 4
UNION ALL SELECT 2, category, region, NULL, CAST(sum(net_revenue) AS DECIMAL(18,2)) FROM done GROUP BY 2, 3
UNION ALL SELECT 1, category, NULL, NULL, CAST(sum(net_revenue) AS DECIMAL(18,2)) FROM done GROUP BY 2
UNION ALL SELECT 0, NULL, NULL, NULL, CAST(sum(net_revenue) AS DECIMAL(18,2)) FROM done
