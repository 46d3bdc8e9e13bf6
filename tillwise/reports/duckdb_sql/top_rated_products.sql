SELECT
    product_id,
    name AS product_name,
    category,
    round(avg(rating)::DECIMAL(28, 9), 2)::DOUBLE AS avg_rating,
    count(*) AS review_count
FROM reviews
JOIN products USING (product_id)
WHERE rating BETWEEN 1 AND 5
GROUP BY ALL
HAVING count(*) >= 15
ORDER BY avg_rating DESC, review_count DESC, product_id
LIMIT 10
