-- uses: sales, clean_products, clean_reviews
WITH trade AS (
    SELECT
        product_id,
        item.category,
        in_stock_units,
        coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
        coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
        coalesce(sum(quantity * sales.unit_price) FILTER (quantity > 0), 0) AS gross_revenue,
        coalesce(sum(COLUMNS('net_revenue|profit')), 0)::DOUBLE
    FROM clean_products AS item
    LEFT JOIN sales USING (product_id)
    GROUP BY ALL
),
ratings AS (
    SELECT product_id, count(*) AS reviews, avg(rating) AS avg_rating
    FROM clean_reviews
    GROUP BY ALL
)
SELECT
    trade.*,
    profit / nullif(net_revenue, 0) AS margin,
    coalesce(reviews, 0) AS review_count,
    avg_rating
FROM trade
LEFT JOIN ratings USING (product_id)
