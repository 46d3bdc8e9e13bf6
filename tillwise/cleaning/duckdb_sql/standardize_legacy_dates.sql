WITH shaped AS (
    SELECT
        row_id,
        signup_dt,
        regexp_replace(signup_dt, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text,
        CASE
            WHEN text SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN 'YYYY-MM-DD'
            WHEN text SIMILAR TO '\d\d?-[A-Za-z]{3}-\d{4}' THEN 'DD-Mon-YYYY'
            WHEN text SIMILAR TO '[A-Za-z]+ \d\d?, \d{4}' THEN 'Month DD, YYYY'
            WHEN text SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN 'MM/DD/YYYY'
        END AS shape,
        CASE WHEN shape IS NOT NULL AND text NOT LIKE '%0000%' THEN
            try_strptime(text, ['%Y-%m-%d', '%d-%b-%Y', '%B %d, %Y', '%m/%d/%Y'])::DATE
        END AS signup_date
    FROM legacy_customers
)
SELECT row_id, signup_dt, signup_date, if(signup_date IS NULL, NULL, shape) AS date_form
FROM shaped
