-- uses: purchases
-- Every product on every day of the calendar, zeros included.
WITH calendar AS (
    SELECT generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY) AS days
    FROM purchases
),
grid AS (SELECT product_id, unnest((SELECT days FROM calendar))::DATE AS day FROM products)
SELECT product_id, day, coalesce(sum(quantity), 0)::BIGINT AS units
FROM grid
LEFT JOIN (SELECT *, order_date::DATE AS day FROM purchases) USING (product_id, day)
GROUP BY ALL
