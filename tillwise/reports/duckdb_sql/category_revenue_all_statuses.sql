-- uses: raw_lines
SELECT
    category,
    round(sum(revenue), 2)::DOUBLE AS total_revenue,
    count(DISTINCT order_id) AS order_count
FROM raw_lines
JOIN products USING (product_id)
GROUP BY category
