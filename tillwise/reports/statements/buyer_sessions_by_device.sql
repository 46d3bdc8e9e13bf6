-- Visits are folded per customer and device before the join, so a robot is only a few rows.
WITH visitors AS (
    SELECT
        customer_id,
        device,
        count(*) AS visits,
        sum(exact(duration_minutes)) AS minutes_spent,
        count(duration_minutes) AS timed_visits,
        sum(pages_viewed) AS pages,
        count(pages_viewed) AS paged_visits
    FROM web_sessions
    GROUP BY customer_id, device
)
SELECT
    device,
    to_hundredths(try_divide(sum(minutes_spent), sum(timed_visits))) AS avg_session_duration_mins,
    to_hundredths(try_divide(cast(sum(pages) AS DECIMAL(20, 0)), sum(paged_visits)))
        AS avg_pages_viewed,
    sum(visits) AS total_sessions
FROM visitors
LEFT SEMI JOIN (SELECT DISTINCT customer_id FROM shop_orders) USING (customer_id)
GROUP BY device
