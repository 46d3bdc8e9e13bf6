-- uses: purchase_history, product_cosines
WITH neighbours AS (
    SELECT *
    FROM product_cosines
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY round(similarity, 9) DESC, other DESC
    ) <= 20
),
scores AS (
    SELECT customer_id, other AS product_id, sum(q * similarity) AS score
    FROM purchase_history
    JOIN neighbours USING (product_id)
    GROUP BY customer_id, other
)
SELECT customer_id, (row_number() OVER best_first)::INTEGER AS rec_rank, product_id, score
FROM scores
ANTI JOIN purchase_history USING (customer_id, product_id)
WINDOW best_first AS (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id DESC)
QUALIFY rec_rank <= 3
