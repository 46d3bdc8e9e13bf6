WITH methods AS (
    SELECT
        country,
        payment_method,
        count(*) AS method_order_count,
        (sum(count(*)) OVER (PARTITION BY country))::BIGINT AS total_order_count
    FROM shop_orders
    JOIN shop_customers USING (customer_id)
    WHERE country IS NOT NULL
    GROUP BY country, payment_method
)
SELECT
    *,
    round((100 * method_order_count / total_order_count)::DECIMAL(28, 9), 2)::DOUBLE
        AS payment_share_percent
FROM methods
