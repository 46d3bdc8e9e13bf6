-- Catalog rows with NaN and infinite numbers as null.
SELECT * REPLACE (
    CASE WHEN isfinite(list_price_usd) THEN list_price_usd END AS list_price_usd,
    CASE WHEN isfinite(supplier_cost) THEN supplier_cost END AS supplier_cost
)
FROM supplier_catalog
