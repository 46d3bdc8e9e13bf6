-- uses: clean_customers, clean_products, clean_order_items, price_fence, revenue_trend_fit
WITH measured (check_name, expected, observed) AS (
    SELECT 'customer_count', (SELECT count(*) FROM shop_customers), count(*) FROM clean_customers
    UNION ALL SELECT 'product_count', (SELECT count(*) FROM products), count(*) FROM clean_products
    UNION ALL
    SELECT 'item_duplicates', 0,
        count(*) - count(DISTINCT (order_id, product_id, quantity, unit_price, discount))
    FROM clean_order_items
    UNION ALL
    SELECT 'max_list_price', (SELECT upper_fence FROM price_fence), max(unit_price)
    FROM clean_products
    UNION ALL SELECT 'regression_r2', 0.8, r2 FROM revenue_trend_fit
)
SELECT
    *,
    coalesce(
        CASE check_name
            WHEN 'max_list_price' THEN observed <= expected
            WHEN 'regression_r2' THEN observed >= expected
            ELSE observed = expected
        END,
        false
    ) AS passed
FROM measured
