-- uses: inbox_fields, inbox_headers
WITH judged AS (
    SELECT
        line_id,
        file_name,
        CASE
            WHEN header IS DISTINCT FROM
                ['Customer Name', 'EMAIL_ADDR', 'Signup_Dt', 'Home City', 'Marketing Segment']
                THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM 5 THEN 'malformed'
            ELSE 'loaded'
        END AS outcome,
        CASE WHEN outcome = 'loaded' THEN fields END AS kept
    FROM inbox_fields
    LEFT JOIN inbox_headers USING (feed, file_name)
    WHERE feed = 'legacy' AND line_no <> 1 AND line_text <> ''
)
SELECT
    line_id, file_name, outcome,
    kept[1] AS customer_name, kept[2] AS email_addr, kept[3] AS signup_dt,
    kept[4] AS home_city, kept[5] AS marketing_segment
FROM judged
