-- The window has no partition, but it sees only one row per month.
WITH order_values AS (
    SELECT order_id, sum(line_revenue(quantity, unit_price, discount)) AS revenue
    FROM order_items
    GROUP BY order_id
),
months AS (
    SELECT left(order_date, 7) AS order_month, sum(revenue) AS revenue
    FROM order_values
    JOIN shop_orders USING (order_id)
    WHERE is_sold(status) AND order_date >= :since AND is_valid_time(order_date)
    GROUP BY ALL
)
SELECT
    order_month,
    to_hundredths(revenue) AS monthly_revenue,
    to_hundredths(previous) AS prev_month_revenue,
    to_hundredths(revenue - previous) AS mom_revenue_change,
    to_hundredths(so_far) AS running_total_revenue
FROM (
    SELECT *, lag(revenue) OVER in_time AS previous, sum(revenue) OVER in_time AS so_far
    FROM months
    WINDOW in_time AS (ORDER BY order_month)
)
ORDER BY order_month
