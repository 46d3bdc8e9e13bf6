-- Orders are counted per customer before the join; the window sees a row per payment method.
WITH habits AS (
    SELECT customer_id, payment_method, count(*) AS orders
    FROM shop_orders
    GROUP BY customer_id, payment_method
),
methods AS (
    SELECT
        country,
        payment_method,
        sum(orders) AS method_order_count,
        sum(sum(orders)) OVER (PARTITION BY country) AS total_order_count
    FROM habits
    JOIN shop_customers USING (customer_id)
    WHERE country IS NOT NULL
    GROUP BY country, payment_method
)
SELECT *, percent_of(method_order_count, total_order_count) AS payment_share_percent
FROM methods
ORDER BY country, payment_share_percent DESC, payment_method
