-- Web sessions with NaN and infinite numbers as null.
SELECT * REPLACE (
    CASE WHEN isfinite(duration_minutes) THEN duration_minutes END AS duration_minutes
)
FROM web_sessions
