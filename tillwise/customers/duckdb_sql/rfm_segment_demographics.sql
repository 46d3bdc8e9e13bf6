-- uses: rfm_scores, clean_customers
WITH people AS (
    SELECT
        *,
        CASE WHEN city NOT IN ('Unknown', '') THEN city END AS real_city,
        count(real_city) OVER (PARTITION BY rfm_segment, city) AS neighbours
    FROM rfm_scores
    JOIN clean_customers USING (customer_id)
)
SELECT
    rfm_segment,
    count(*) AS customer_count,
    median(age) AS median_age,
    avg((gender = 'F')::INTEGER) AS female_share,
    avg((gender = 'M')::INTEGER) AS male_share,
    first(real_city ORDER BY neighbours DESC, city) AS top_city,
    max(neighbours) AS top_city_customers
FROM people
GROUP BY ALL
