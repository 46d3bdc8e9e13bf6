-- uses: raw_lines
SELECT
    CASE
        WHEN age < 25 THEN 'Under 25'
        WHEN age < 41 THEN '25-40'
        WHEN age < 61 THEN '41-60'
        WHEN age >= 61 THEN 'Over 60'
        ELSE 'Unknown'
    END AS age_group,
    count(DISTINCT order_id) AS total_orders,
    round(sum(revenue), 2)::DOUBLE AS net_revenue,
    round((sum(revenue) / total_orders)::DECIMAL(28, 9), 2)::DOUBLE AS avg_order_value,
    round(avg(if(quantity < 0, 100, 0))::DECIMAL(28, 9), 2)::DOUBLE AS return_rate_percent
FROM raw_lines
JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id)
GROUP BY age_group
