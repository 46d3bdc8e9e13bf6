-- uses: sales
SELECT order_id, customer_id, product_id, order_date, quantity
FROM sales
WHERE quantity > 0
