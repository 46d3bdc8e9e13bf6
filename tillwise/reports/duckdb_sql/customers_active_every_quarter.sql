-- uses: clean_orders
SELECT customer_id, name, email, count(DISTINCT quarter(order_date)) AS quarters_active
FROM clean_orders
JOIN shop_customers USING (customer_id)
WHERE order_date::DATE BETWEEN '2024-04-01' AND '2024-12-30'
GROUP BY ALL
HAVING quarters_active = 3
