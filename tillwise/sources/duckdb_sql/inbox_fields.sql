-- Every inbox line split into unquoted fields; the list is null if a field is ill-formed.
SELECT
    *,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM inbox_lines
