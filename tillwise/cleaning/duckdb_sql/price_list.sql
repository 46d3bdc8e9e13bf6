-- uses: finite_products, price_fence
SELECT
    product_id,
    regexp_replace(
        COLUMNS('name|category'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    ),
    if(unit_price > upper_fence, upper_fence, unit_price) AS unit_price,
    cost
FROM (SELECT *, (SELECT upper_fence FROM price_fence) AS upper_fence FROM finite_products)
