-- A window per category would sort a whole category in one task. Instead, the distinct revenues
-- are ranked within narrow bands, and each band is shifted by the size of the higher bands.
WITH product_sales AS (
    SELECT product_id, sum(line_revenue(quantity, unit_price, discount)) AS revenue
    FROM sold_lines
    GROUP BY product_id
),
sold AS (
    SELECT product_id, category, name AS product_name, to_hundredths(revenue) AS total_revenue
    FROM product_sales
    JOIN products USING (product_id)
),
levels AS (
    SELECT DISTINCT
        category,
        total_revenue,
        floor(sign(total_revenue) * log1p(abs(total_revenue)) * 256) AS band
    FROM sold
),
bands AS (
    SELECT
        category,
        band,
        sum(count(*)) OVER (PARTITION BY category ORDER BY band DESC) - count(*) AS levels_above
    FROM levels
    GROUP BY category, band
),
ranks AS (
    SELECT
        levels.category,
        total_revenue,
        levels_above + row_number() OVER (
            PARTITION BY levels.category, levels.band ORDER BY total_revenue DESC
        ) AS place
    FROM levels
    JOIN bands ON levels.category <=> bands.category AND levels.band <=> bands.band
)
SELECT sold.*, cast(place AS INT) AS rev_rank
FROM sold
JOIN ranks ON sold.category <=> ranks.category AND sold.total_revenue <=> ranks.total_revenue
ORDER BY category, rev_rank, product_id
