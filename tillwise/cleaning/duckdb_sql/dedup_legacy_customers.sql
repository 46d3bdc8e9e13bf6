-- uses: standardize_legacy_dates
WITH stripped AS (
    SELECT
        row_id,
        signup_date,
        regexp_replace(
            COLUMNS('name|addr|city|segment'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        )
    FROM legacy_customers
    JOIN standardize_legacy_dates USING (row_id)
    WHERE lower(customer_name) NOT LIKE '%test%' AND lower(email_addr) NOT LIKE '%test%'
),
merged AS (
    SELECT
        lower(email_addr) AS email,
        any_value(COLUMNS('name|city|segment') ORDER BY signup_date NULLS LAST, row_id),
        min(signup_date) AS first_date,
        count(*) AS source_rows
    FROM stripped
    GROUP BY email
)
SELECT
    email,
    array_to_string([
        upper(word[1]) || lower(word[2:])
        FOR word IN regexp_extract_all(customer_name, '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.')
    ], '') AS customer_name,
    array_to_string([
        upper(word[1]) || lower(word[2:])
        FOR word IN regexp_extract_all(home_city, '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.')
    ], '') AS home_city,
    upper(marketing_segment) AS marketing_segment,
    first_date AS signup_date,
    source_rows
FROM merged
