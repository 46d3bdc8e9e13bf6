-- uses: monthly_sales
WITH months AS (
    SELECT order_month, row_number() OVER (ORDER BY order_month) AS place, revenue::DOUBLE AS y
    FROM monthly_sales
),
fits AS (
    SELECT
        *,
        regr_intercept(y, place) OVER history AS a,
        regr_slope(y, place) OVER history AS b,
        regr_syy(y, place) OVER history - b * b * 1150 AS unexplained
    FROM months
    WINDOW history AS (ORDER BY place ROWS 23 PRECEDING)
)
SELECT
    fits.order_month AS origin_month,
    (target.place - fits.place)::INTEGER AS horizon,
    target.order_month AS target_month,
    a + b * target.place AS predicted_revenue,
    target.y AS actual_revenue,
    1.96 * sqrt(greatest(unexplained, 0) / 22 * (1 + 1 / 24 + (horizon + 11.5) ** 2 / 1150))
        AS half_width,
    abs(actual_revenue - predicted_revenue) <= half_width AS inside_band
FROM fits
JOIN months AS target ON target.place BETWEEN fits.place + 1 AND fits.place + 2
WHERE fits.place >= 24
