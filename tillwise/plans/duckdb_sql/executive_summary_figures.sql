-- uses: rfm_scores, revenue_trend_fit, category_margin
WITH margins AS (SELECT * FROM category_margin WHERE margin IS NOT NULL)
SELECT
    (SELECT avg((rfm_segment = 'Champions')::INTEGER) FROM rfm_scores) AS champions_customer_share,
    (
        SELECT sum(if(rfm_segment = 'Champions', monetary, 0)) / nullif(sum(monetary), 0)
        FROM rfm_scores
    ) AS champions_revenue_share,
    slope AS monthly_growth,
    r2,
    intercept + slope * (month_count + 1) AS next_month_revenue,
    (SELECT first(category ORDER BY margin DESC, category) FROM margins) AS best_category,
    (SELECT max(margin) FROM margins) AS best_margin,
    (SELECT first(category ORDER BY margin, category) FROM margins) AS worst_category,
    (SELECT min(margin) FROM margins) AS worst_margin
FROM revenue_trend_fit
