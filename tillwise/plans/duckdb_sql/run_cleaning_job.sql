-- uses: clean_customers, clean_products, clean_orders, clean_order_items, clean_reviews
-- uses: clean_web_sessions, price_fence, price_outlier_log, catalog_overlap_stats, distinct_lines
SELECT 'price_fence' AS metric, upper_fence AS metric_value FROM price_fence
UNION ALL SELECT 'clean_customers_rows', count(*) FROM clean_customers
UNION ALL SELECT 'clean_products_rows', count(*) FROM clean_products
UNION ALL SELECT 'clean_orders_rows', count(*) FROM clean_orders
UNION ALL SELECT 'clean_order_items_rows', count(*) FROM clean_order_items
UNION ALL SELECT 'clean_reviews_rows', count(*) FROM clean_reviews
UNION ALL SELECT 'clean_web_sessions_rows', count(*) FROM clean_web_sessions
UNION ALL SELECT 'price_outliers', count(*) FROM price_outlier_log
UNION ALL SELECT 'overlap_count', overlap_count FROM catalog_overlap_stats
UNION ALL SELECT 'db_only_count', db_only_count FROM catalog_overlap_stats
UNION ALL SELECT 'catalog_only_count', catalog_only_count FROM catalog_overlap_stats
UNION ALL SELECT 'item_rows_before', count(*) FROM order_items
UNION ALL
SELECT 'duplicates_removed', count(*)
FROM order_items ANTI JOIN distinct_lines USING (order_item_id)
UNION ALL
SELECT 'unknown_product_items', count(*) FROM distinct_lines ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'invalid_ratings', count(*) FROM reviews WHERE coalesce(rating, 0) NOT BETWEEN 1 AND 5
