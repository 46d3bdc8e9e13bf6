-- uses: daily_units, clean_products
WITH lead_times AS (
    SELECT product_id, (sum(units) OVER thirty)::BIGINT AS demand
    FROM daily_units
    WINDOW thirty AS (PARTITION BY product_id ORDER BY day ROWS 29 PRECEDING)
    QUALIFY count(*) OVER thirty = 30
)
SELECT
    product_id,
    in_stock_units,
    round(quantile_cont(demand, 0.95), 6) AS reorder_point,
    max(demand) AS peak_demand,
    avg((demand > in_stock_units)::INTEGER) AS stockout_share,
    CASE WHEN in_stock_units IS NOT NULL
        THEN reorder_point > 0 AND in_stock_units <= reorder_point END AS restock
FROM lead_times
JOIN clean_products USING (product_id)
GROUP BY product_id, in_stock_units
