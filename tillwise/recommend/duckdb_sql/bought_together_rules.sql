-- uses: purchases
WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS holders
    FROM (SELECT DISTINCT order_id, product_id FROM purchases)
)
SELECT
    a.product_id,
    b.product_id AS other_product_id,
    count(*) AS pair_orders,
    pair_orders / max(a.holders) AS confidence,
    confidence * (SELECT count(DISTINCT order_id) FROM baskets) / max(b.holders) AS lift
FROM baskets AS a
JOIN baskets AS b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id
HAVING pair_orders >= 3
