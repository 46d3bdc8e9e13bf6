-- uses: raw_lines, sold_orders
WITH months AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, sum(revenue) AS amount
    FROM raw_lines
    JOIN sold_orders USING (order_id)
    WHERE year(order_date) >= 2023
    GROUP BY ALL
),
unrounded AS (
    SELECT
        order_month,
        amount AS monthly_revenue,
        lag(amount) OVER in_time AS prev_month_revenue,
        amount - prev_month_revenue AS mom_revenue_change,
        sum(amount) OVER in_time AS running_total_revenue
    FROM months
    WINDOW in_time AS (ORDER BY order_month)
)
SELECT order_month, round(COLUMNS('revenue'), 2)::DOUBLE FROM unrounded
