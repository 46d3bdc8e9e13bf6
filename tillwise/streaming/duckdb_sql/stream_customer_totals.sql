-- uses: sales
SELECT
    customer_id,
    max(order_date) AS last_order_date,
    count(DISTINCT order_id) AS frequency,
    coalesce(sum(net_revenue), 0)::DOUBLE AS monetary
FROM sales
WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY ALL
