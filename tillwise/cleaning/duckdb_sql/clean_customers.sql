-- uses: normalised_accounts, dedup_legacy_customers
SELECT
    account.* REPLACE (
        coalesce(city, 'Unknown') AS city,
        coalesce(age, (SELECT trunc(median(age))::INTEGER FROM shop_customers)) AS age,
        coalesce(gender, 'Not Specified') AS gender
    ),
    coalesce(marketing_segment, 'STANDARD') AS marketing_segment
FROM normalised_accounts AS account
LEFT JOIN dedup_legacy_customers USING (email)
