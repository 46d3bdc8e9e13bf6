-- uses: reorder_alerts_from_history, finite_products
WITH quoted AS (SELECT sku AS product_id, min(in_stock_units) AS stock FROM supplier_catalog GROUP BY sku)
SELECT
    product_id,
    stock AS in_stock_units,
    reorder_point,
    stock - ceil(reorder_point)::BIGINT AS excess_units,
    excess_units * cost AS tied_up_capital
FROM reorder_alerts_from_history
JOIN finite_products USING (product_id)
LEFT JOIN quoted USING (product_id)
WHERE excess_units > 0 OR stock IS NULL
