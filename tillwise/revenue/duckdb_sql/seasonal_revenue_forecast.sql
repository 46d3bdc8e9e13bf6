-- uses: sales
WITH sold AS (
    SELECT category, 12 * year(order_date) + month(order_date) - 1 AS x, sum(net_revenue) AS y
    FROM sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT category, x, coalesce(y, 0)::DOUBLE AS y
    FROM (SELECT category, min(x) AS opening FROM sold WHERE category IS NOT NULL GROUP BY ALL)
    JOIN (SELECT DISTINCT x FROM sold) ON x >= opening
    LEFT JOIN sold USING (category, x)
),
centred AS (
    SELECT *, x - avg(x) OVER season AS dx, y - avg(y) OVER season AS dy
    FROM months
    WINDOW season AS (PARTITION BY category, x % 12)
),
targets AS (
    SELECT
        category,
        coalesce(sum(dx * dy) / nullif(sum(dx * dx), 0), 0) AS monthly_growth,
        (SELECT max(x) FROM sold) + unnest(range(1, 13)) AS target
    FROM centred
    GROUP BY category
)
SELECT
    category,
    printf('%04d-%02d', target // 12, target % 12 + 1) AS order_month,
    count(*) FILTER (in_season) AS years_seen,
    monthly_growth,
    greatest(coalesce(avg(carried) FILTER (in_season), avg(carried)), 0) AS predicted_revenue
FROM (
    SELECT *, x % 12 = target % 12 AS in_season, y + monthly_growth * (target - x) AS carried
    FROM targets
    JOIN months USING (category)
)
GROUP BY ALL
