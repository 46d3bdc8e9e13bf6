-- uses: finite_items, finite_products
SELECT 'rating_range' AS rule_name, review_id AS row_id, rating::DOUBLE AS bad_value,
    NULL::BIGINT AS first_row_id
FROM reviews
WHERE rating NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'duplicate_item', order_item_id, NULL, min(order_item_id) OVER copies AS earliest
FROM finite_items
WINDOW copies AS (PARTITION BY order_id, product_id, quantity, unit_price, discount)
QUALIFY earliest < order_item_id
UNION ALL
SELECT 'price_markup', product_id, unit_price, NULL
FROM finite_products
WHERE unit_price::DECIMAL(24, 7) > 11 * cost::DECIMAL(24, 7)
