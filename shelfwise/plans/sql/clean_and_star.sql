-- Clean tables and star schema rebuilt from the raw views raw_products,
-- raw_customers and raw_order_lines (DuckDB dialect). Report queries append
-- a comma and further CTEs, or directly their final SELECT.
WITH
p_dedup AS (
    SELECT * FROM raw_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_id) = 1
),
p_norm AS (
    SELECT product_id,
           regexp_replace(product_name, '^\s+|\s+$', '', 'g') AS product_name,
           array_to_string(list_transform(
               string_split(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), ' '),
               lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS category,
           regexp_replace(subcategory, '^\s+|\s+$', '', 'g') AS subcategory,
           unit_price, unit_cost, supplier_lead_time_days
    FROM p_dedup
),
p_median AS (
    SELECT subcategory, median(supplier_lead_time_days) AS med FROM p_norm GROUP BY subcategory
),
clean_products AS (
    SELECT p.product_id, p.product_name, p.category, p.subcategory, p.unit_price, p.unit_cost,
           CAST(trunc(COALESCE(p.supplier_lead_time_days, m.med, 5)) AS INTEGER) AS supplier_lead_time_days,
           CAST(p.unit_price - p.unit_cost AS DECIMAL(18,2)) AS standard_margin,
           CAST(round(CAST(p.unit_price - p.unit_cost AS DECIMAL(38,10)) / p.unit_price, 4) AS DECIMAL(6,4)) AS standard_margin_rate
    FROM p_norm p LEFT JOIN p_median m ON p.subcategory = m.subcategory
),
c_dedup AS (
    SELECT * FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_id) = 1
),
c_norm AS (
    SELECT customer_id,
           regexp_replace(first_name, '^\s+|\s+$', '', 'g') AS first_name,
           regexp_replace(last_name, '^\s+|\s+$', '', 'g') AS last_name,
           lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email,
           age, income_bracket,
           regexp_replace(region, '^\s+|\s+$', '', 'g') AS region,
           regexp_replace(acquisition_channel, '^\s+|\s+$', '', 'g') AS acquisition_channel,
           acquisition_date,
           regexp_replace(loyalty_tier, '^\s+|\s+$', '', 'g') AS loyalty_tier
    FROM c_dedup
),
c_age AS (
    SELECT *, CAST(trunc(COALESCE(age, (SELECT median(age) FROM c_norm))) AS INTEGER) AS age_int FROM c_norm
),
clean_customers AS (
    SELECT customer_id, first_name, last_name, email, age_int AS age,
           COALESCE(income_bracket, 'Unknown') AS income_bracket, region, acquisition_channel,
           CAST(try_strptime(acquisition_date, '%Y-%m-%d') AS DATE) AS acquisition_date, loyalty_tier,
           CASE WHEN age_int > 0 AND age_int <= 25 THEN '18-25'
                WHEN age_int > 25 AND age_int <= 35 THEN '26-35'
                WHEN age_int > 35 AND age_int <= 50 THEN '36-50'
                WHEN age_int > 50 AND age_int <= 65 THEN '51-65'
                WHEN age_int > 65 AND age_int <= 120 THEN '65+' END AS age_group
    FROM c_age
),
l_dedup AS (
    SELECT DISTINCT order_id, customer_id, order_timestamp, channel, payment_method, product_id, quantity,
           unit_price, discount_percent, shipping_cost, order_status, delivery_days
    FROM raw_order_lines
),
l_parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(order_timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(order_timestamp, '%Y/%m/%d %H:%M:%S') END AS ts
    FROM l_dedup
),
l_base AS (
    SELECT l.order_id, l.customer_id, l.ts AS order_timestamp,
           CASE l.channel WHEN 'Web' THEN 'Web' WHEN 'web' THEN 'Web' WHEN 'WEB' THEN 'Web' WHEN 'Online-Web' THEN 'Web'
                WHEN 'Mobile App' THEN 'Mobile App' WHEN 'mobile_app' THEN 'Mobile App' WHEN 'Mobile-App' THEN 'Mobile App'
                WHEN 'APP' THEN 'Mobile App' WHEN 'In-Store' THEN 'In-Store' WHEN 'in_store' THEN 'In-Store'
                WHEN 'INSTORE' THEN 'In-Store' WHEN 'Physical Store' THEN 'In-Store' ELSE l.channel END AS channel,
           l.payment_method, l.product_id, abs(l.quantity) AS quantity, l.unit_price, l.discount_percent,
           l.shipping_cost, l.order_status, l.delivery_days,
           CAST(l.ts AS DATE) AS order_date, strftime(l.ts, '%Y-%m') AS order_year_month,
           (l.order_status = 'Returned' OR l.quantity < 0) AS is_return,
           p.unit_cost,
           CAST(abs(l.quantity) * l.unit_price AS DECIMAL(18,2)) AS gross_revenue
    FROM l_parsed l LEFT JOIN clean_products p ON l.product_id = p.product_id
    WHERE l.ts IS NOT NULL
),
l_money AS (
    SELECT *, CAST(round(gross_revenue * discount_percent, 2) AS DECIMAL(18,2)) AS discount_amount,
           CAST(quantity * unit_cost AS DECIMAL(18,2)) AS cogs
    FROM l_base
),
clean_order_lines AS (
    SELECT order_id, customer_id, order_timestamp, channel, payment_method, product_id, quantity, unit_price,
           discount_percent, shipping_cost, order_status, delivery_days, order_date, order_year_month, is_return,
           unit_cost, gross_revenue, discount_amount,
           CAST(gross_revenue - discount_amount AS DECIMAL(18,2)) AS net_revenue, cogs,
           CASE WHEN order_status = 'Completed' THEN CAST(gross_revenue - discount_amount AS DECIMAL(18,2)) ELSE 0 END AS realized_net_revenue,
           CASE WHEN order_status = 'Completed' THEN cogs ELSE 0 END AS realized_cogs,
           CAST(CASE WHEN order_status = 'Completed' THEN gross_revenue - discount_amount ELSE 0 END
                - CASE WHEN order_status = 'Completed' THEN cogs ELSE 0 END AS DECIMAL(18,2)) AS realized_gross_margin
    FROM l_money
),
dim_customer AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, * FROM clean_customers
),
dim_product AS (
    SELECT row_number() OVER (ORDER BY product_id) AS product_key, * FROM clean_products
),
dim_channel AS (
    SELECT * FROM (VALUES (1, 'Web'), (2, 'Mobile App'), (3, 'In-Store')) t(channel_key, channel_name)
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
           strftime(d, '%Y-%m') AS year_month, year(d) AS calendar_year, quarter(d) AS calendar_quarter
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(d)
),
order_rollup AS (
    SELECT order_id, min(customer_id) AS customer_id, min(channel) AS channel, min(order_timestamp) AS order_timestamp,
           min(order_date) AS order_date, min(order_status) AS order_status, min(payment_method) AS payment_method,
           max(CAST(is_return AS INTEGER)) AS is_returned,
           CAST(sum(gross_revenue) AS DECIMAL(18,2)) AS gross_amount,
           CAST(sum(discount_amount) AS DECIMAL(18,2)) AS discount_amount,
           CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_amount,
           CAST(COALESCE(sum(cogs), 0) AS DECIMAL(18,2)) AS cogs_amount,
           CAST(sum(quantity) AS BIGINT) AS item_count,
           min(shipping_cost) AS shipping_cost, min(delivery_days) AS delivery_days
    FROM clean_order_lines GROUP BY order_id
),
fact_orders AS (
    SELECT row_number() OVER (ORDER BY o.order_id) AS order_key, o.order_id, c.customer_key,
           CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS date_key, ch.channel_key,
           o.order_timestamp, o.order_status, o.payment_method, o.is_returned, o.gross_amount, o.discount_amount,
           o.net_amount, o.cogs_amount, CAST(o.net_amount - o.cogs_amount AS DECIMAL(18,2)) AS gross_margin,
           o.item_count, o.shipping_cost, o.delivery_days
    FROM order_rollup o
    LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
    LEFT JOIN dim_channel ch ON ch.channel_name = o.channel
),
fact_order_items AS (
    SELECT f.order_key, l.order_id, c.customer_key, p.product_key,
           CAST(strftime(l.order_date, '%Y%m%d') AS INTEGER) AS date_key, ch.channel_key,
           l.quantity, l.unit_price, l.unit_cost, l.discount_percent, l.gross_revenue, l.discount_amount,
           l.net_revenue, l.cogs, CAST(l.net_revenue - l.cogs AS DECIMAL(18,2)) AS gross_profit,
           l.order_status, CAST(l.is_return AS INTEGER) AS is_returned
    FROM clean_order_lines l
    LEFT JOIN dim_customer c ON l.customer_id = c.customer_id
    LEFT JOIN dim_product p ON l.product_id = p.product_id
    LEFT JOIN dim_channel ch ON ch.channel_name = l.channel
    LEFT JOIN fact_orders f ON f.order_id = l.order_id
)
