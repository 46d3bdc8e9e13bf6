-- uses: inbox_fields, inbox_headers
WITH judged AS (
    SELECT
        line_id,
        file_name,
        CASE
            WHEN header IS DISTINCT FROM
                ['SKU', 'item_name', 'dept', 'list_price_usd', 'supplier_cost', 'in_stock_units']
                THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM 6 THEN 'malformed'
            WHEN NOT regexp_full_match(fields[1], ' *-?[0-9]+ *')
                OR NOT regexp_full_match(fields[4], ' *-?[0-9]+(\.[0-9]+)? *')
                OR NOT regexp_full_match(fields[5], ' *-?[0-9]+(\.[0-9]+)? *')
                OR NOT regexp_full_match(fields[6], ' *-?[0-9]+ *')
                OR fields[1] IS NOT NULL AND try_cast(fields[1] AS BIGINT) IS NULL
                OR fields[6] IS NOT NULL AND try_cast(fields[6] AS INTEGER) IS NULL
                THEN 'bad_value'
            ELSE 'loaded'
        END AS outcome,
        CASE WHEN outcome = 'loaded' THEN fields END AS kept
    FROM inbox_fields
    LEFT JOIN inbox_headers USING (feed, file_name)
    WHERE feed = 'catalog' AND line_no <> 1 AND line_text <> ''
)
SELECT
    line_id, file_name, outcome,
    kept[1]::BIGINT AS sku, kept[2] AS item_name, kept[3] AS dept,
    kept[4]::DOUBLE AS list_price_usd, kept[5]::DOUBLE AS supplier_cost,
    kept[6]::INTEGER AS in_stock_units
FROM judged
