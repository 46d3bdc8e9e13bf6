-- uses: finite_products, finite_catalog
WITH folded AS (
    SELECT
        product_id, unit_price, cost, list_price_usd, supplier_cost,
        lower(regexp_replace(
            COLUMNS('name|dept|^cat'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        ))
    FROM finite_products
    JOIN finite_catalog ON sku = product_id
)
SELECT
    product_id,
    count(*) AS catalog_rows,
    coalesce(bool_or(item_name <> name), false) AS name_differs,
    coalesce(bool_or(dept <> category), false) AS dept_differs,
    min(unit_price) / nullif(min(list_price_usd), 0) AS price_ratio,
    min(cost) / nullif(min(supplier_cost), 0) AS cost_ratio
FROM folded
GROUP BY ALL
