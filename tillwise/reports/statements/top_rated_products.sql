WITH well_reviewed AS (
    SELECT
        product_id,
        to_hundredths(cast(sum(rating) AS DECIMAL(20, 0)) / count(*)) AS avg_rating,
        count(*) AS review_count
    FROM reviews
    WHERE rating BETWEEN 1 AND 5
    GROUP BY product_id
    HAVING count(*) >= :min_reviews
)
SELECT product_id, name AS product_name, category, avg_rating, review_count
FROM well_reviewed
JOIN products USING (product_id)
ORDER BY avg_rating DESC, review_count DESC, product_id
LIMIT :products
