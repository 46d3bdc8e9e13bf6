-- uses: raw_lines
SELECT
    payment_method,
    status,
    count(DISTINCT order_id) AS order_count,
    round(sum(revenue), 2)::DOUBLE AS booked_value
FROM shop_orders
LEFT JOIN raw_lines USING (order_id)
GROUP BY ALL
