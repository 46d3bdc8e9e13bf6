-- Both joins are one to one, so neither a huge order nor a reseller can overload a task.
WITH order_values AS (
    SELECT order_id, sum(line_revenue(quantity, unit_price, discount)) AS revenue
    FROM order_items
    GROUP BY order_id
),
spenders AS (
    SELECT customer_id, to_hundredths(sum(revenue)) AS lifetime_spend
    FROM order_values
    JOIN shop_orders USING (order_id)
    WHERE is_sold(status)
    GROUP BY customer_id
)
SELECT customer_id, name, email, city, signup_date, lifetime_spend
FROM spenders
JOIN shop_customers USING (customer_id)
ORDER BY lifetime_spend DESC NULLS LAST, customer_id
LIMIT :customers
