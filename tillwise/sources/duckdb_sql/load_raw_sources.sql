-- uses: finite_items, finite_products, finite_sessions, finite_catalog
WITH counted AS (
    SELECT 'shop_customers' AS source_name, *, row_number() OVER () AS column_no
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM shop_customers)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'products' AS source_name, *, row_number() OVER () AS column_no
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM finite_products)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'shop_orders' AS source_name, *, row_number() OVER () AS column_no
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM shop_orders)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'order_items' AS source_name, *, row_number() OVER () AS column_no
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM finite_items)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'reviews' AS source_name, *, row_number() OVER () AS column_no
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM reviews)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'web_sessions' AS source_name, *, row_number() OVER () AS column_no
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM finite_sessions)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'legacy_customers' AS source_name, *, row_number() OVER () AS column_no
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM legacy_customers)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'supplier_catalog' AS source_name, *, row_number() OVER () AS column_no
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM finite_catalog)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
)
SELECT
    source_name, column_name, column_no::INTEGER AS column_no, row_count,
    row_count - filled AS null_count
FROM counted
