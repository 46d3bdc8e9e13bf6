-- uses: sold_orders
SELECT
    category,
    count(*) AS total_items,
    count(*) FILTER (quantity < 0) AS return_items,
    round((100 * return_items / total_items)::DECIMAL(28, 9), 2)::DOUBLE AS return_rate_percent
FROM order_items
JOIN sold_orders USING (order_id)
JOIN products USING (product_id)
GROUP BY category
