-- uses: sold_orders, clean_web_sessions
SELECT
    order_id,
    session_id,
    device,
    date_diff('second', session_date, order_date) AS seconds_before,
    session_date::DATE = order_date::DATE AS same_day
FROM sold_orders AS sold
LEFT JOIN clean_web_sessions AS visit
    ON visit.customer_id = sold.customer_id AND session_date <= order_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY session_date DESC, session_id DESC) = 1
