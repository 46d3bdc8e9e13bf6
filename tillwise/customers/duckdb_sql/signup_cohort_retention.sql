-- uses: normalised_accounts, sold_orders
WITH members AS (
    SELECT
        customer_id,
        signup_date,
        strftime(signup_date, '%Y-%m') AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM normalised_accounts
)
SELECT
    cohort_month,
    date_diff('month', signup_date, order_date::DATE)::INTEGER AS months_since_signup,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention_rate
FROM members
JOIN sold_orders USING (customer_id)
WHERE months_since_signup >= 0
GROUP BY cohort_month, months_since_signup, cohort_size
