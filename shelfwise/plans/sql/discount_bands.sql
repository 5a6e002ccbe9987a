-- Revenue, discounts, realized profit and margin, returns and units per discount band.
, banded AS (
    SELECT *, CASE WHEN discount_percent = 0 THEN '1. Full Price (0%)' WHEN discount_percent <= 0.10 THEN '2. Light Discount (1-10%)'
                   WHEN discount_percent <= 0.20 THEN '3. Moderate Discount (11-20%)' WHEN discount_percent <= 0.30 THEN '4. Deep Promo (21-30%)'
                   ELSE '5. Clearance (> 30%)' END AS band
    FROM fact_order_items
), agg AS (
    SELECT band, count(*) AS n, CAST(sum(gross_revenue) AS DECIMAL(18,2)) AS gross_revenue,
           CAST(sum(discount_amount) AS DECIMAL(18,2)) AS discounts_granted,
           CAST(COALESCE(sum(net_revenue) FILTER (WHERE order_status = 'Completed'), 0) AS DECIMAL(18,2)) AS rn,
           CAST(COALESCE(sum(gross_profit) FILTER (WHERE order_status = 'Completed'), 0) AS DECIMAL(18,2)) AS rp,
           count(*) FILTER (WHERE is_returned = 1) AS returns, avg(quantity) AS units
    FROM banded GROUP BY 1
)
SELECT band AS discount_depth_band, n AS total_line_items, gross_revenue, discounts_granted, rn AS realized_net_revenue,
       rp AS realized_gross_profit,
       sign(100.0 * rp / NULLIF(rn, 0)) * floor(abs(100.0 * rp / NULLIF(rn, 0)) * 100 + 0.5) / 100 AS realized_margin_pct,
       floor(100.0 * returns / n * 100 + 0.5) / 100 AS return_rate_pct,
       floor(units * 100 + 0.5) / 100 AS avg_units_per_line
FROM agg
