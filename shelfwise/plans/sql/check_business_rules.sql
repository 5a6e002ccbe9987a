-- Violations of each business rule; a NULL test counts as a violation.
SELECT 'products' AS table_name, 'unit_price_positive' AS rule, count(*) AS checked_rows, count(*) FILTER (WHERE NOT COALESCE(unit_price > 0, false)) AS violations FROM clean_products
UNION ALL SELECT 'products', 'unit_cost_positive', count(*), count(*) FILTER (WHERE NOT COALESCE(unit_cost > 0, false)) FROM clean_products
UNION ALL SELECT 'products', 'price_covers_cost', count(*), count(*) FILTER (WHERE NOT COALESCE(unit_price >= unit_cost, false)) FROM clean_products
UNION ALL SELECT 'products', 'category_title_case', count(*), count(*) FILTER (WHERE NOT COALESCE(category = array_to_string(list_transform(string_split(lower(category), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' '), false)) FROM clean_products
UNION ALL SELECT 'customers', 'age_in_range', count(*), count(*) FILTER (WHERE NOT COALESCE(age BETWEEN 18 AND 100, false)) FROM clean_customers
UNION ALL SELECT 'customers', 'email_has_at', count(*), count(*) FILTER (WHERE NOT COALESCE(contains(email, '@'), false)) FROM clean_customers
UNION ALL SELECT 'order_lines', 'quantity_positive', count(*), count(*) FILTER (WHERE NOT COALESCE(quantity > 0, false)) FROM clean_order_lines
UNION ALL SELECT 'order_lines', 'discount_in_range', count(*), count(*) FILTER (WHERE NOT COALESCE(discount_percent BETWEEN 0 AND 1, false)) FROM clean_order_lines
UNION ALL SELECT 'order_lines', 'net_revenue_non_negative', count(*), count(*) FILTER (WHERE NOT COALESCE(net_revenue >= 0, false)) FROM clean_order_lines
