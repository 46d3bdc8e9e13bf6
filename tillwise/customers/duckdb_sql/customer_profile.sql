-- uses: clean_customers, sales, clean_reviews, primary_devices
WITH trade AS (
    SELECT
        customer_id,
        marketing_segment,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(net_revenue), 0)::DOUBLE AS net_spend,
        count(*) FILTER (quantity < 0) AS return_lines,
        max(order_date) AS last_order_date,
        coalesce(
            array_to_string(list_sort(list(DISTINCT product_id) FILTER (quantity > 0))[:10], ', '),
            ''
        ) AS purchased
    FROM clean_customers
    LEFT JOIN sales USING (customer_id)
    GROUP BY ALL
)
SELECT
    *,
    (SELECT count(*) FROM clean_reviews WHERE customer_id = trade.customer_id) AS review_count,
    (SELECT avg(rating) FROM clean_reviews WHERE customer_id = trade.customer_id) AS avg_rating,
    (SELECT count(*) FROM web_sessions WHERE customer_id = trade.customer_id) AS session_count,
    (SELECT device FROM primary_devices WHERE customer_id = trade.customer_id) AS primary_device
FROM trade
