-- uses: daily_units
WITH monthly AS (
    SELECT product_id, date_trunc('month', day) AS month, sum(units) AS y
    FROM daily_units
    GROUP BY ALL
),
latest AS (SELECT DISTINCT month FROM monthly WHERE y > 0 ORDER BY month DESC LIMIT 24)
SELECT
    product_id,
    sum(y)::BIGINT AS total_units,
    regr_intercept(y, x) AS intercept,
    regr_slope(y, x) AS slope,
    CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r2,
    intercept + slope * (count(*) + 1) AS next_month_units,
    intercept + slope * (count(*) + 2) AS second_month_units
FROM monthly
JOIN (SELECT month, row_number() OVER (ORDER BY month) AS x FROM latest) USING (month)
GROUP BY product_id
HAVING total_units > 0 AND count(*) >= 2
