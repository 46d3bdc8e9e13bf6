-- uses: monthly_sales
SELECT order_month, row_number() OVER (ORDER BY order_month) AS x, revenue::DOUBLE AS y
FROM (SELECT * FROM monthly_sales ORDER BY order_month DESC LIMIT 24)
