-- uses: finite_sessions
SELECT * REPLACE (
    CASE WHEN session_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' AND session_date >= '0001'
        THEN try_strptime(session_date, '%Y-%m-%d %H:%M:%S') END AS session_date
)
FROM finite_sessions
