-- uses: purchases, clean_products
WITH drawn AS (
    SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY order_date) AS so_far
    FROM purchases
    WHERE order_date >= '2024-01-01'
)
SELECT
    product_id,
    in_stock_units AS initial_stock,
    sum(quantity)::BIGINT AS units_purchased,
    min(order_date::DATE) FILTER (so_far > in_stock_units) AS stockout_date
FROM drawn
JOIN clean_products USING (product_id)
GROUP BY product_id, in_stock_units
HAVING units_purchased > in_stock_units
