-- uses: load_legacy_export_files
WITH everything AS (
    SELECT false AS is_new, * FROM legacy_customers
    UNION ALL
    SELECT true, * EXCLUDE (file_name, outcome) FROM load_legacy_export_files
),
stripped AS (
    SELECT
        is_new,
        row_id,
        regexp_replace(
            COLUMNS('name|addr|dt|city|segment'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        )
    FROM everything
    WHERE lower(customer_name) NOT LIKE '%test%' AND lower(email_addr) NOT LIKE '%test%'
),
dated AS (
    SELECT
        *,
        CASE WHEN signup_dt NOT LIKE '%0000%' AND signup_dt SIMILAR TO
            '\d{4}-\d\d?-\d\d?|(\d\d?-[A-Za-z]{3}-|[A-Za-z]+ \d\d?, |\d\d?/\d\d?/)\d{4}'
        THEN try_strptime(signup_dt, ['%Y-%m-%d', '%d-%b-%Y', '%B %d, %Y', '%m/%d/%Y'])::DATE
        END AS day
    FROM stripped
),
merged AS (
    SELECT
        lower(email_addr) AS email,
        any_value(COLUMNS('name|city|segment') ORDER BY day NULLS LAST, is_new, row_id),
        min(day) AS signup_date,
        count(*) AS source_rows,
        count(*) FILTER (is_new) AS new_rows
    FROM dated
    GROUP BY email
)
SELECT * REPLACE (
    array_to_string([
        upper(word[1]) || lower(word[2:])
        FOR word IN regexp_extract_all(customer_name, '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.')
    ], '') AS customer_name,
    array_to_string([
        upper(word[1]) || lower(word[2:])
        FOR word IN regexp_extract_all(home_city, '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.')
    ], '') AS home_city,
    upper(marketing_segment) AS marketing_segment
)
FROM merged
