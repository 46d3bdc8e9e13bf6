SELECT
    product_id,
    count(*) FILTER (rating BETWEEN 1 AND 6) AS accepted_count,
    count(*) FILTER (rating = 6) AS repaired_count,
    count(*) - accepted_count AS rejected_count,
    avg(least(rating, 5)) FILTER (rating BETWEEN 1 AND 6) AS avg_rating
FROM reviews
GROUP BY product_id
