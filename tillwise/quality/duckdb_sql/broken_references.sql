WITH uses (child_table, child_column, id, is_child) AS (
    SELECT 'shop_orders', 'customer_id', customer_id, true FROM shop_orders
    UNION ALL SELECT 'reviews', 'customer_id', customer_id, true FROM reviews
    UNION ALL SELECT 'web_sessions', 'customer_id', customer_id, true FROM web_sessions
    UNION ALL SELECT 'order_items', 'product_id', product_id, true FROM order_items
    UNION ALL SELECT 'reviews', 'product_id', product_id, true FROM reviews
    UNION ALL SELECT 'order_items', 'order_id', order_id, true FROM order_items
    UNION ALL SELECT 'order_items', 'order_id', order_id, false FROM shop_orders
    UNION ALL
    SELECT unnest(['order_items', 'reviews']), 'product_id', product_id, false FROM products
    UNION ALL
    SELECT unnest(['shop_orders', 'reviews', 'web_sessions']), 'customer_id', customer_id, false
    FROM shop_customers
),
ids AS (
    SELECT
        child_table, child_column, id,
        count(*) FILTER (is_child) AS children, NOT bool_and(is_child) AS has_parent
    FROM uses
    GROUP BY ALL
)
SELECT
    child_table,
    child_column,
    coalesce(sum(children), 0)::BIGINT AS child_rows,
    coalesce(sum(children) FILTER (id IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(children) FILTER (id IS NOT NULL AND NOT has_parent), 0)::BIGINT AS orphan_rows,
    count(id) FILTER (NOT has_parent) AS orphan_keys,
    count(*) FILTER (children = 0) AS unused_parents
FROM (
    VALUES ('shop_orders', 'customer_id'), ('reviews', 'customer_id'),
        ('web_sessions', 'customer_id'), ('order_items', 'product_id'),
        ('reviews', 'product_id'), ('order_items', 'order_id')
) AS foreign_keys (child_table, child_column)
LEFT JOIN ids USING (child_table, child_column)
GROUP BY ALL
