-- uses: raw_lines, sold_orders
SELECT
    category,
    round(sum(revenue), 2)::DOUBLE AS total_revenue,
    count(DISTINCT order_id) AS order_count,
    round((sum(revenue) / order_count)::DECIMAL(28, 9), 2)::DOUBLE AS average_order_value
FROM raw_lines
JOIN sold_orders USING (order_id)
JOIN products USING (product_id)
GROUP BY category
