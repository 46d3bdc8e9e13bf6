-- uses: clean_reviews, sold_orders
WITH written AS (
    SELECT customer_id, rating, try_cast(review_date AS DATE) AS review_day
    FROM clean_reviews
    WHERE review_date SIMILAR TO '\d{4}-\d\d-\d\d' AND review_date >= '0001'
),
followed AS (
    SELECT
        rating,
        EXISTS (
            SELECT *
            FROM sold_orders
            WHERE customer_id = written.customer_id
                AND order_date::DATE BETWEEN review_day + 1 AND review_day + 90
        ) AS reordered
    FROM written
    WHERE customer_id IS NOT NULL
        AND review_day + 90 <= (SELECT max(order_date)::DATE FROM sold_orders)
)
SELECT
    rating,
    count(*) AS review_count,
    count(*) FILTER (reordered) AS reordered_reviews,
    reordered_reviews / review_count AS reorder_rate
FROM followed
GROUP BY rating
