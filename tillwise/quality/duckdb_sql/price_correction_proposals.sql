-- uses: price_outlier_log, finite_catalog, sales
WITH outliers AS (
    SELECT
        product_id,
        unit_price,
        upper_fence,
        (SELECT min(list_price_usd) FROM finite_catalog WHERE sku = product_id) AS supplier_price
    FROM price_outlier_log
)
SELECT
    outliers.*,
    coalesce(sum(net_revenue), 0)::DOUBLE AS capped_revenue,
    coalesce(sum(
        quantity * (1 - discount::DECIMAL(9, 4))
        * if(sales.unit_price > supplier_price, supplier_price, sales.unit_price)::DECIMAL(24, 7)
    ), 0)::DOUBLE AS corrected_revenue
FROM outliers
LEFT JOIN sales USING (product_id)
GROUP BY ALL
