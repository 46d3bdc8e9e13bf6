-- uses: sales
SELECT
    if(grouping(category) = 1, 'all', 'category') AS grain,
    category,
    year(order_date)::INTEGER AS sales_year,
    coalesce(sum(net_revenue) FILTER (month(order_date) >= 10), 0)::DOUBLE AS q4_revenue,
    coalesce(sum(net_revenue) FILTER (month(order_date) < 10), 0)::DOUBLE AS other_revenue,
    q4_revenue / nullif(other_revenue / 3, 0) AS q4_index
FROM sales
WHERE order_date IS NOT NULL
GROUP BY sales_year, ROLLUP (category)
