-- Point-in-time churn features at the 2025-10-01 cutoff with the 90-day label.
, hist AS (
    SELECT * FROM clean_order_lines WHERE order_timestamp <= TIMESTAMP '2025-10-01 00:00:00'
), per_order AS (
    SELECT customer_id, order_id, count(*) AS n_lines,
           count(*) FILTER (WHERE is_return) AS n_ret,
           count(*) FILTER (WHERE order_status = 'Cancelled') AS n_can,
           count(*) FILTER (WHERE order_status = 'Completed') AS c_lines,
           sum(net_revenue) FILTER (WHERE order_status = 'Completed') AS c_net,
           max(net_revenue) FILTER (WHERE order_status = 'Completed') AS c_max,
           sum(realized_gross_margin) FILTER (WHERE order_status = 'Completed') AS c_margin,
           sum(quantity) FILTER (WHERE order_status = 'Completed') AS c_qty,
           sum(discount_percent) FILTER (WHERE order_status = 'Completed') AS c_disc,
           max(order_timestamp) FILTER (WHERE order_status = 'Completed') AS c_last,
           bool_or(order_status = 'Completed' AND order_timestamp >= TIMESTAMP '2025-10-01 00:00:00' - INTERVAL 30 DAY) AS c30,
           bool_or(order_status = 'Completed' AND order_timestamp >= TIMESTAMP '2025-10-01 00:00:00' - INTERVAL 90 DAY) AS c90
    FROM hist GROUP BY 1, 2
), stats AS (
    SELECT customer_id, count(*) AS orders, sum(n_ret) AS rets, sum(n_can) AS cans, sum(c_lines) AS c_lines,
           count(*) FILTER (WHERE c_lines > 0) AS c_orders, sum(c_net) AS c_net, max(c_max) AS c_max,
           sum(c_margin) AS c_margin, sum(c_qty) AS c_qty, sum(c_disc) AS c_disc, max(c_last) AS last_completed_at,
           count(*) FILTER (WHERE c30) AS o30, count(*) FILTER (WHERE c90) AS o90
    FROM per_order GROUP BY 1
), ch_pick AS (
    SELECT customer_id, channel FROM (SELECT customer_id, channel, count(*) AS n FROM hist WHERE channel IS NOT NULL GROUP BY 1, 2)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, channel) = 1
), pay_pick AS (
    SELECT customer_id, payment_method FROM (SELECT customer_id, payment_method, count(*) AS n FROM hist WHERE payment_method IS NOT NULL GROUP BY 1, 2)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, payment_method) = 1
), breadth AS (
    SELECT h.customer_id, CAST(count(DISTINCT p.category) AS INTEGER) AS distinct_categories
    FROM hist h LEFT JOIN clean_products p ON h.product_id = p.product_id GROUP BY 1
), labels AS (
    SELECT customer_id,
           CASE WHEN count(*) FILTER (WHERE order_status = 'Completed' AND order_timestamp > TIMESTAMP '2025-10-01 00:00:00') > 0 THEN 0 ELSE 1 END AS churn_90d
    FROM clean_order_lines WHERE order_timestamp <= TIMESTAMP '2025-10-01 00:00:00' + INTERVAL 90 DAY
    GROUP BY 1 HAVING count(*) FILTER (WHERE order_timestamp <= TIMESTAMP '2025-10-01 00:00:00') > 0
), fbase AS (
    SELECT s.*, c.acquisition_date, c.age, c.income_bracket, c.region, c.acquisition_channel, c.loyalty_tier,
           CAST(date_diff('day', c.acquisition_date, DATE '2025-10-01') AS INTEGER) AS tenure_days,
           s.c_lines > 0 AS has_completed,
           ch.channel AS pick_channel, pp.payment_method AS pick_payment, b.distinct_categories, l.churn_90d
    FROM stats s
    LEFT JOIN clean_customers c ON s.customer_id = c.customer_id
    LEFT JOIN ch_pick ch ON s.customer_id = ch.customer_id
    LEFT JOIN pay_pick pp ON s.customer_id = pp.customer_id
    JOIN breadth b ON s.customer_id = b.customer_id
    JOIN labels l ON s.customer_id = l.customer_id
), churn_features AS (
    SELECT customer_id, acquisition_date, age, income_bracket, region, acquisition_channel, loyalty_tier, tenure_days,
           COALESCE((epoch(TIMESTAMP '2025-10-01 00:00:00') - epoch(last_completed_at)) / 86400.0, CAST(tenure_days AS DOUBLE)) AS recency_days,
           CAST(CASE WHEN has_completed THEN c_orders ELSE 1 END AS INTEGER) AS frequency,
           CASE WHEN has_completed THEN CAST(c_net AS DOUBLE) ELSE 0.0 END AS total_net_spend,
           CASE WHEN has_completed THEN CAST(c_net AS DOUBLE) / c_lines ELSE 0.0 END AS avg_order_value,
           CASE WHEN has_completed THEN CAST(c_max AS DOUBLE) ELSE 0.0 END AS max_order_value,
           CASE WHEN has_completed THEN CAST(COALESCE(c_margin, 0) AS DOUBLE) ELSE 0.0 END AS total_gross_profit,
           CAST(CASE WHEN has_completed THEN c_qty ELSE 1 END AS INTEGER) AS total_items,
           CASE WHEN has_completed THEN CAST(c_qty AS DOUBLE) / c_lines ELSE 1.0 END AS avg_items_per_order,
           CASE WHEN has_completed THEN CAST(c_disc AS DOUBLE) / c_lines ELSE 0.0 END AS avg_discount_received,
           CAST(rets AS DOUBLE) / orders AS return_rate,
           CAST(cans AS DOUBLE) / orders AS cancellation_rate,
           CAST(o30 AS INTEGER) AS orders_last_30d, CAST(o90 AS INTEGER) AS orders_last_90d,
           o30 / (o90 / 3.0 + 0.1) AS order_velocity_ratio,
           COALESCE(pick_channel, 'Web') AS primary_channel, COALESCE(pick_payment, 'Credit Card') AS primary_payment,
           distinct_categories,
           CASE WHEN has_completed AND c_net > 0 THEN CAST(COALESCE(c_margin, 0) AS DOUBLE) / CAST(c_net AS DOUBLE) ELSE 0.0 END AS gross_margin_ratio,
           CAST(churn_90d AS INTEGER) AS churn_90d
    FROM fbase
), stand_in AS (
    SELECT *, CASE WHEN recency_days IS NULL THEN 1.0
                   ELSE sign(least(1.0, recency_days / 180.0)) * floor(abs(least(1.0, recency_days / 180.0)) * 10000 + 0.5) / 10000 END AS churn_probability
    FROM churn_features
), actions AS (
    SELECT *, CASE WHEN churn_probability >= 0.80 THEN 'Critical Risk' WHEN churn_probability >= 0.50 THEN 'High Risk'
                   WHEN churn_probability >= 0.25 THEN 'Moderate Risk' ELSE 'Low Risk (Healthy)' END AS risk_tier
    FROM stand_in
), prescribed AS (
    SELECT *, CASE WHEN risk_tier = 'Critical Risk' AND (total_net_spend > 800 OR COALESCE(loyalty_tier IN ('Gold', 'Platinum'), false))
                        THEN 'VIP Concierge Outreach + Personalized Re-engagement Gift'
                   WHEN risk_tier = 'Critical Risk' THEN 'Automated Win-Back 20% Discount Voucher'
                   WHEN risk_tier = 'High Risk' AND total_net_spend > 500 THEN 'Targeted Product Recommendation + Free Shipping Perk'
                   WHEN risk_tier = 'High Risk' THEN 'Dynamic Cart Abandonment / Catalog Push'
                   WHEN risk_tier = 'Moderate Risk' THEN 'Category Exploration Newsletter + Loyalty Point Bonus'
                   ELSE 'Standard Marketing Cadence / Cross-Sell' END AS prescribed_action
    FROM actions
)
