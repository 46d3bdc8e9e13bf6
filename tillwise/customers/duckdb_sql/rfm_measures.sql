-- uses: sales
SELECT
    customer_id,
    coalesce(
        date_diff('second', max(order_date), (SELECT max(order_date) FROM sales)) // 86400, 0
    )::INTEGER AS recency,
    count(DISTINCT order_id) AS frequency,
    coalesce(sum(net_revenue), 0) AS monetary
FROM shop_customers
LEFT JOIN (SELECT * FROM sales WHERE order_date IS NOT NULL) USING (customer_id)
GROUP BY customer_id
