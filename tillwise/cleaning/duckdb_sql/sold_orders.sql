-- uses: clean_orders
SELECT order_id, customer_id, order_date
FROM clean_orders
WHERE status IN ('completed', 'returned')
