SELECT
    (SELECT count(*) FROM products) AS total_db_products,
    (SELECT count(DISTINCT sku) FROM supplier_catalog) AS total_catalog_products,
    (SELECT count(*) FROM products SEMI JOIN supplier_catalog ON sku = product_id) AS overlap_count,
    (SELECT count(*) FROM products ANTI JOIN supplier_catalog ON sku = product_id) AS db_only_count,
    (SELECT count(DISTINCT sku) FROM supplier_catalog ANTI JOIN products ON sku = product_id)
        AS catalog_only_count
