-- uses: comparable_records
-- DuckDB's levenshtein counts bytes, so the single edit is searched for by position.
WITH accounts AS (SELECT * FROM comparable_records WHERE source_name = 'shop'),
candidates AS (
    SELECT a.record_id AS row_id, b.record_id AS account, (a.name <> b.name)::INTEGER AS edits
    FROM (SELECT * FROM comparable_records ANTI JOIN accounts USING (email)) AS a
    JOIN accounts AS b USING (city)
    WHERE a.source_name = 'legacy' AND abs(length(a.name) - length(b.name)) <= 1 AND list_bool_or([
        a.name[:i - 1] = b.name[:i - 1] AND (
            a.name[i + 1:] IN (b.name[i + 1:], b.name[i:]) OR a.name[i:] = b.name[i + 1:]
        )
        FOR i IN range(1, length(a.name) + 2)
    ])
)
SELECT
    row_id,
    first(account ORDER BY edits, account) AS customer_id,
    min(edits) AS name_distance,
    count(*) AS candidate_count
FROM candidates
GROUP BY ALL
