-- uses: normalised_accounts, dedup_legacy_customers
WITH accounts AS (
    SELECT city, gender, age, marketing_segment
    FROM normalised_accounts
    LEFT JOIN dedup_legacy_customers USING (email)
),
gaps (table_name, column_name, row_count, known_rows, fill_value) AS (
    SELECT 'clean_customers', 'city', count(*), count(city), 'Unknown' FROM accounts
    UNION ALL
    SELECT 'clean_customers', 'gender', count(*), count(gender), 'Not Specified' FROM accounts
    UNION ALL
    SELECT 'clean_customers', 'marketing_segment', count(*), count(marketing_segment), 'STANDARD'
    FROM accounts
    UNION ALL
    SELECT 'clean_customers', 'age', count(*), count(age), trunc(median(age))::INTEGER::TEXT
    FROM accounts
    UNION ALL
    SELECT
        'clean_products',
        'in_stock_units',
        count(*),
        count((SELECT min(in_stock_units) FROM supplier_catalog WHERE sku = product_id)),
        (SELECT trunc(median(in_stock_units))::INTEGER::TEXT FROM supplier_catalog)
    FROM products
)
SELECT
    table_name,
    column_name,
    row_count,
    row_count - known_rows AS missing_rows,
    missing_rows / nullif(row_count, 0) AS missing_share,
    fill_value
FROM gaps
