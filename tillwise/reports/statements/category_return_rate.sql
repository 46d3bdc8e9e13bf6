-- Counting per product first makes the join to products one to one, best sellers included.
WITH product_lines AS (
    SELECT product_id, count(*) AS all_lines, count_if(quantity < 0) AS return_lines
    FROM sold_lines
    GROUP BY product_id
)
SELECT
    category,
    sum(all_lines) AS total_items,
    sum(return_lines) AS return_items,
    percent_of(sum(return_lines), sum(all_lines)) AS return_rate_percent
FROM product_lines
JOIN products USING (product_id)
GROUP BY category
ORDER BY return_rate_percent DESC, category
