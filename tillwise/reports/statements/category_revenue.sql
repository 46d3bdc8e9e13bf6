-- Lines are folded per order and category first, so no distinct count is needed.
WITH order_parts AS (
    SELECT order_id, category, sum(line_revenue(quantity, unit_price, discount)) AS revenue
    FROM sold_category_lines
    GROUP BY order_id, category
)
SELECT
    category,
    to_hundredths(sum(revenue)) AS total_revenue,
    count(*) AS order_count,
    to_hundredths(sum(revenue) / count(*)) AS average_order_value
FROM order_parts
GROUP BY category
ORDER BY total_revenue DESC, category
