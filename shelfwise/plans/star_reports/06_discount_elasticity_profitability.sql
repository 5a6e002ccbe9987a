-- Revenue, realized profit and returns by depth of discount.
WITH banded AS (
    SELECT CASE WHEN discount_percent = 0 THEN '1. Full Price (0%)'
                WHEN discount_percent <= 0.10 THEN '2. Light Discount (1-10%)'
                WHEN discount_percent <= 0.20 THEN '3. Moderate Discount (11-20%)'
                WHEN discount_percent <= 0.30 THEN '4. Deep Promo (21-30%)'
                ELSE '5. Clearance (> 30%)' END AS discount_depth_band,
           order_status, gross_revenue, discount_amount, net_revenue, gross_profit, is_returned
    FROM fact_order_items
)
SELECT discount_depth_band,
       count(*) AS line_items,
       sum(gross_revenue) AS gross_revenue,
       sum(discount_amount) AS discounts_granted,
       sum(net_revenue) FILTER (WHERE order_status = 'Completed') AS realized_net_revenue,
       sum(gross_profit) FILTER (WHERE order_status = 'Completed') AS realized_gross_profit,
       round(100 * avg(is_returned), 2) AS return_rate_pct
FROM banded
GROUP BY discount_depth_band
ORDER BY discount_depth_band
