-- uses: normalised_accounts, dedup_legacy_customers
WITH compared AS (
    SELECT
        unnest(['name', 'city', 'signup_date', 'email']) AS field_name,
        unnest([name, city, a.signup_date::VARCHAR, a.email]) AS ours,
        unnest([customer_name, home_city, r.signup_date::VARCHAR, r.email]) AS theirs,
        a.email = r.email AS is_match,
        true AS is_row
    FROM normalised_accounts AS a
    FULL JOIN dedup_legacy_customers AS r ON a.email = r.email
)
SELECT
    field_name,
    count(*) FILTER (ours = theirs) AS agree_count,
    count(*) FILTER (ours <> theirs) AS differ_count,
    count(ours) FILTER (theirs IS NULL) AS shop_only_count,
    count(theirs) FILTER (ours IS NULL) AS legacy_only_count,
    count(is_row) FILTER (ours IS NULL AND theirs IS NULL) AS neither_count
FROM unnest(['name', 'city', 'signup_date', 'email']) AS fields (field_name)
LEFT JOIN (SELECT * FROM compared WHERE is_match OR field_name = 'email') USING (field_name)
GROUP BY ALL
