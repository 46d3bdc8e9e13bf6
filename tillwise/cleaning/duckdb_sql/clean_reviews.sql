SELECT * REPLACE (least(rating, 5) AS rating, coalesce(review_text, '') AS review_text)
FROM reviews
WHERE rating BETWEEN 1 AND 6
