-- Valid times sort like their text, so the date range is pushed down to the Parquet scan.
WITH active_quarters AS (
    SELECT DISTINCT customer_id, trunc(try_cast(left(order_date, 10) AS DATE), 'quarter')
    FROM shop_orders
    WHERE order_date >= :since AND order_date < :before AND is_valid_time(order_date)
),
regulars AS (
    SELECT customer_id, count(*) AS quarters_active
    FROM active_quarters
    GROUP BY customer_id
    HAVING count(*) = :quarters
)
SELECT customer_id, name, email, quarters_active
FROM regulars
JOIN shop_customers USING (customer_id)
