-- uses: sales
SELECT
    strftime(order_date, '%Y-%m') AS order_month,
    category,
    count(DISTINCT order_id) AS order_count,
    count(*) AS line_count,
    coalesce(sum(net_revenue), 0)::DOUBLE AS net_revenue
FROM sales
WHERE order_date IS NOT NULL
GROUP BY ALL
