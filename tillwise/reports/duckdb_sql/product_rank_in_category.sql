-- uses: raw_lines, sold_orders
WITH sold AS (
    SELECT
        product_id, category, name AS product_name, round(sum(revenue), 2)::DOUBLE AS total_revenue
    FROM raw_lines
    JOIN sold_orders USING (order_id)
    JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT *, (dense_rank() OVER by_revenue)::INTEGER AS rev_rank
FROM sold
WINDOW by_revenue AS (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST)
