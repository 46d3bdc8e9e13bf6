-- uses: raw_lines, sold_orders
SELECT customer_id, name, email, city, signup_date, round(sum(revenue), 2)::DOUBLE AS lifetime_spend
FROM raw_lines
JOIN sold_orders USING (order_id)
JOIN shop_customers USING (customer_id)
GROUP BY ALL
ORDER BY lifetime_spend DESC NULLS LAST, customer_id
LIMIT 20
