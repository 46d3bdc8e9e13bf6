-- uses: distinct_lines, price_list
SELECT line.* REPLACE (
    if(line.unit_price > listed.unit_price, listed.unit_price, line.unit_price) AS unit_price
)
FROM distinct_lines AS line
JOIN price_list AS listed USING (product_id)
