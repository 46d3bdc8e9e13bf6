-- Lines roll up to orders and orders to customers, so both joins are one to one.
WITH per_order AS (
    SELECT
        order_id,
        sum(line_revenue(quantity, unit_price, discount)) AS revenue,
        count(*) AS all_lines,
        count_if(quantity < 0) AS return_lines
    FROM order_items
    GROUP BY order_id
),
per_customer AS (
    SELECT
        customer_id,
        count(*) AS orders,
        sum(revenue) AS revenue,
        sum(all_lines) AS all_lines,
        sum(return_lines) AS return_lines
    FROM per_order
    JOIN shop_orders USING (order_id)
    GROUP BY customer_id
)
SELECT
    CASE
        WHEN age < 25 THEN 'Under 25'
        WHEN age <= 40 THEN '25-40'
        WHEN age <= 60 THEN '41-60'
        WHEN age > 60 THEN 'Over 60'
        ELSE 'Unknown'
    END AS age_group,
    sum(orders) AS total_orders,
    to_hundredths(sum(revenue)) AS net_revenue,
    to_hundredths(sum(revenue) / sum(orders)) AS avg_order_value,
    percent_of(sum(return_lines), sum(all_lines)) AS return_rate_percent
FROM per_customer
JOIN shop_customers USING (customer_id)
GROUP BY ALL
ORDER BY net_revenue DESC, age_group
