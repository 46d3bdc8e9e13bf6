-- Which ways of paying go with cancelled, pending and returned orders, and how much is at stake?
WITH order_values AS (
    SELECT order_id, sum(line_revenue(quantity, unit_price, discount)) AS revenue
    FROM order_items
    GROUP BY order_id
)
SELECT payment_method, status, count(*) AS order_count, to_hundredths(sum(revenue)) AS booked_value
FROM shop_orders
LEFT JOIN order_values USING (order_id)
GROUP BY payment_method, status
ORDER BY payment_method, status
