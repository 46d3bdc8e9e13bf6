-- uses: comparable_records
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (ORDER BY source_name DESC, record_id) AS node
    FROM comparable_records
),
links AS (
    SELECT a.node, b.node AS other FROM numbered AS a JOIN numbered AS b USING (email)
    UNION
    SELECT a.node, b.node FROM numbered AS a JOIN numbered AS b USING (name, city, signup_date)
),
reachable AS (
    SELECT node AS origin, node FROM numbered
    UNION
    SELECT origin, other FROM reachable JOIN links USING (node)
),
clusters AS (SELECT origin, min(node) AS root, count(*) AS cluster_size FROM reachable GROUP BY ALL)
SELECT
    own.source_name,
    own.record_id,
    head.source_name AS cluster_source,
    head.record_id AS cluster_record_id,
    cluster_size
FROM clusters
JOIN numbered AS own ON own.node = origin
JOIN numbered AS head ON head.node = root
