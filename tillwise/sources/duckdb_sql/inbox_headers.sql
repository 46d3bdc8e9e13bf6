-- uses: inbox_fields
SELECT
    feed,
    file_name,
    [regexp_replace(field, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR field IN fields]
        AS header
FROM inbox_fields
WHERE line_no = 1
