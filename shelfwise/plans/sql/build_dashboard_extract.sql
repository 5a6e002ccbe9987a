-- Headline measures per period and slicer selection, counted customer by customer.
, located AS (
    SELECT f.order_id, f.customer_key, c.customer_key IS NOT NULL AS known, f.order_status, f.is_returned, f.net_amount, f.gross_margin,
           CAST(f.date_key AS VARCHAR) AS day, ch.channel_name, c.loyalty_tier, c.region
    FROM fact_orders f LEFT JOIN dim_channel ch USING (channel_key) LEFT JOIN dim_customer c USING (customer_key)
), timed AS (
    SELECT *, unnest([day[1:4] || '-' || day[5:6], day[1:4], 'all']) AS period FROM located
), selections AS (
    SELECT * FROM (VALUES (false), (true)) a(by_channel), (VALUES (false), (true)) b(by_tier), (VALUES (false), (true)) c(by_region)
), per_customer AS (
    SELECT period, concat_ws('+', CASE WHEN by_channel THEN 'channel' END, CASE WHEN by_tier THEN 'loyalty_tier' END,
                             CASE WHEN by_region THEN 'region' END) AS slicers,
           CASE WHEN by_channel THEN channel_name END AS channel, CASE WHEN by_tier THEN loyalty_tier END AS loyalty_tier,
           CASE WHEN by_region THEN region END AS region, customer_key, known,
           count(*) AS n, count(*) FILTER (WHERE order_status = 'Completed') AS done,
           count(*) FILTER (WHERE is_returned = 1) AS returned,
           sum(net_amount) FILTER (WHERE order_status = 'Completed') AS net,
           sum(gross_margin) FILTER (WHERE order_status = 'Completed') AS profit
    FROM timed CROSS JOIN selections GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT period, slicers, channel, loyalty_tier, region,
       CAST(sum(n) AS BIGINT) AS total_orders, CAST(sum(done) AS BIGINT) AS completed_orders, CAST(sum(returned) AS BIGINT) AS returned_orders,
       CAST(COALESCE(sum(net), 0) AS DECIMAL(18,2)) AS net_revenue, CAST(COALESCE(sum(profit), 0) AS DECIMAL(18,2)) AS gross_profit,
       count(*) FILTER (WHERE known AND done > 0) AS active_customers, count(*) FILTER (WHERE known AND done > 1) AS repeat_customers
FROM per_customer GROUP BY 1, 2, 3, 4, 5
