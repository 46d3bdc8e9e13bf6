-- uses: purchases
WITH known AS (SELECT * FROM purchases SEMI JOIN shop_customers USING (customer_id)),
past AS (
    SELECT
        customer_id,
        product_id,
        sum(quantity)::DOUBLE AS q,
        sqrt(sum(sum(quantity) ** 2) OVER (PARTITION BY product_id)) AS norm
    FROM known
    WHERE order_date < '2024-10-01'
    GROUP BY customer_id, product_id
),
targets AS (
    SELECT DISTINCT customer_id, product_id
    FROM known
    ANTI JOIN past USING (customer_id, product_id)
    WHERE order_date >= '2024-10-01'
        AND customer_id IN (SELECT customer_id FROM past)
        AND product_id IN (SELECT product_id FROM past)
),
cosines AS (
    SELECT a.product_id, b.product_id AS other, sum(a.q * b.q) / max(a.norm * b.norm) AS similarity
    FROM past AS a
    JOIN past AS b USING (customer_id)
    GROUP BY ALL
),
scores AS (
    SELECT customer_id, other AS product_id, round(sum(q * similarity), 9) AS score
    FROM past
    JOIN cosines USING (product_id)
    GROUP BY customer_id, other
),
candidates AS (
    SELECT customer_id, unnest((SELECT list(DISTINCT past.product_id) FROM past)) AS product_id
    FROM (SELECT DISTINCT customer_id FROM targets)
),
merits AS (
    SELECT
        customer_id,
        product_id,
        unnest(['similarity', 'popularity']) AS method_name,
        unnest([coalesce(score, 0), buyers]) AS merit
    FROM candidates
    ANTI JOIN past USING (customer_id, product_id)
    JOIN (SELECT product_id, count(*) AS buyers FROM past GROUP BY ALL) USING (product_id)
    LEFT JOIN scores USING (customer_id, product_id)
),
offers AS (
    SELECT *
    FROM merits
    QUALIFY row_number() OVER (
        PARTITION BY method_name, customer_id ORDER BY merit DESC, product_id DESC
    ) <= 3
),
counts AS (
    SELECT
        method_name,
        (SELECT count(DISTINCT customer_id) FROM targets) AS test_customers,
        count(DISTINCT customer_id) AS hit_customers
    FROM unnest(['similarity', 'popularity']) AS methods (method_name)
    LEFT JOIN (SELECT * FROM offers JOIN targets USING (customer_id, product_id))
        USING (method_name)
    GROUP BY method_name
)
SELECT *, hit_customers / nullif(test_customers, 0) AS hit_rate FROM counts
