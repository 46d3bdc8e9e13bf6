-- uses: clean_web_sessions
SELECT
    date_trunc('hour', session_date) AS hour_start,
    device,
    count(*) AS session_count,
    avg(duration_minutes) AS avg_duration_minutes,
    avg(pages_viewed) AS avg_pages_viewed
FROM clean_web_sessions
WHERE session_date IS NOT NULL
GROUP BY ALL
