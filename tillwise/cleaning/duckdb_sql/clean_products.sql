-- uses: price_list
SELECT
    *,
    coalesce(
        (SELECT min(offer.in_stock_units) FROM supplier_catalog AS offer WHERE sku = product_id),
        (SELECT trunc(median(offer.in_stock_units))::INTEGER FROM supplier_catalog AS offer)
    ) AS in_stock_units
FROM price_list
