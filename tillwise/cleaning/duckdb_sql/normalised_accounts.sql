WITH stripped AS (
    SELECT
        * EXCLUDE (name, email, city, gender),
        regexp_replace(
            COLUMNS('name|email|city|gender'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        )
    FROM shop_customers
)
SELECT
    customer_id,
    array_to_string([
        upper(word[1]) || lower(word[2:])
        FOR word IN regexp_extract_all(name, '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.')
    ], '') AS name,
    lower(email) AS email,
    CASE WHEN signup_date SIMILAR TO '\d{4}-\d\d-\d\d' AND signup_date >= '0001'
        THEN try_cast(signup_date AS DATE) END AS signup_date,
    array_to_string([
        upper(word[1]) || lower(word[2:])
        FOR word IN regexp_extract_all(city, '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.')
    ], '') AS city,
    country,
    age,
    array_to_string([
        upper(word[1]) || lower(word[2:])
        FOR word IN regexp_extract_all(gender, '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.')
    ], '') AS gender
FROM stripped
