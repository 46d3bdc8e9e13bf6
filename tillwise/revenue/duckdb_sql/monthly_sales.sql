-- uses: sales
SELECT strftime(order_date, '%Y-%m') AS order_month, coalesce(sum(net_revenue), 0) AS revenue
FROM sales
WHERE order_date IS NOT NULL
GROUP BY ALL
