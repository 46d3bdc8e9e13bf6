-- Products with NaN and infinite numbers as null.
SELECT * REPLACE (
    CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price,
    CASE WHEN isfinite(cost) THEN cost END AS cost
)
FROM products
