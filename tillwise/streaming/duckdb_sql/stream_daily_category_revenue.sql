-- uses: sales
SELECT
    order_date::DATE AS sale_date,
    category,
    count(*) AS line_count,
    count(*) FILTER (quantity < 0) AS return_lines,
    coalesce(sum(net_revenue), 0)::DOUBLE AS net_revenue
FROM sales
WHERE order_date IS NOT NULL
GROUP BY ALL
