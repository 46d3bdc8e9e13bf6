-- uses: purchases
SELECT
    customer_id,
    product_id,
    sum(quantity)::DOUBLE AS q,
    sqrt(sum(sum(quantity) ** 2) OVER (PARTITION BY product_id)) AS norm
FROM purchases
SEMI JOIN shop_customers USING (customer_id)
GROUP BY customer_id, product_id
