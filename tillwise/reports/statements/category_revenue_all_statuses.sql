WITH order_parts AS (
    SELECT order_id, category, sum(line_revenue(quantity, unit_price, discount)) AS revenue
    FROM category_lines
    GROUP BY order_id, category
)
SELECT category, to_hundredths(sum(revenue)) AS total_revenue, count(order_id) AS order_count
FROM order_parts
GROUP BY category
ORDER BY total_revenue DESC, category
