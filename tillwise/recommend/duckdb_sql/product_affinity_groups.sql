-- uses: product_cosines
WITH RECURSIVE links AS (
    SELECT product_id AS node, other
    FROM product_cosines
    WHERE common_buyers >= 3 AND round(similarity, 9) >= 0.2
),
reachable AS (
    SELECT product_id, product_id AS node FROM products
    UNION
    SELECT product_id, other FROM reachable JOIN links USING (node)
)
SELECT
    product_id,
    min(node) AS group_id,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.node = product_id) AS link_count
FROM reachable
GROUP BY product_id
