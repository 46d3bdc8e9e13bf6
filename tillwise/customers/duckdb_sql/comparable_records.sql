-- uses: normalised_accounts, standardize_legacy_dates
WITH records AS (
    SELECT 'shop' AS source_name, customer_id AS record_id, signup_date, name, email, city
    FROM normalised_accounts
    UNION ALL
    SELECT 'legacy', row_id, signup_date, customer_name, email_addr, home_city
    FROM legacy_customers
    JOIN standardize_legacy_dates USING (row_id)
    WHERE lower(concat(customer_name, ' ', email_addr)) NOT LIKE '%test%'
),
stripped AS (
    SELECT
        * EXCLUDE (name, email, city),
        regexp_replace(
            COLUMNS('^name|email|city'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        )
    FROM records
)
SELECT * EXCLUDE (name, email, city), nullif(lower(COLUMNS('^name|email|city')), '') FROM stripped
