-- uses: finite_sessions
SELECT
    device,
    round(avg(duration_minutes)::DECIMAL(28, 9), 2)::DOUBLE AS avg_session_duration_mins,
    round(avg(pages_viewed)::DECIMAL(28, 9), 2)::DOUBLE AS avg_pages_viewed,
    count(*) AS total_sessions
FROM finite_sessions
SEMI JOIN shop_orders USING (customer_id)
GROUP BY device
