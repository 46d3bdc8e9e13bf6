-- uses: purchase_history
SELECT
    a.product_id,
    b.product_id AS other,
    count(*) AS common_buyers,
    sum(a.q * b.q) / max(a.norm * b.norm) AS similarity
FROM purchase_history AS a
JOIN purchase_history AS b USING (customer_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
