-- uses: clean_web_sessions, sold_orders
SELECT
    session_id,
    customer_id,
    device,
    count(*) AS order_count,
    first(order_id ORDER BY order_date, order_id) AS first_order_id,
    min(date_diff('second', session_date, order_date)) AS seconds_to_order
FROM clean_web_sessions
JOIN sold_orders USING (customer_id)
WHERE order_date >= session_date AND order_date::DATE = session_date::DATE
GROUP BY ALL
