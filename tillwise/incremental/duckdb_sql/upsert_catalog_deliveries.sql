-- uses: load_catalog_files
WITH opening AS (
    SELECT sku, min(in_stock_units) AS units
    FROM supplier_catalog
    WHERE sku IS NOT NULL
    GROUP BY sku
),
winners AS (
    SELECT sku, in_stock_units AS units, delivered_on, file_name
    FROM load_catalog_files
    JOIN inbox_lines USING (line_id, file_name)
    WHERE sku IS NOT NULL AND in_stock_units IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY delivered_on DESC, line_id DESC) = 1
)
SELECT
    sku,
    coalesce(winners.units, opening.units) AS in_stock_units,
    delivered_on,
    file_name,
    CASE
        WHEN winners.sku IS NULL THEN 'kept'
        WHEN opening.sku IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS merge_action
FROM opening
FULL JOIN winners USING (sku)
