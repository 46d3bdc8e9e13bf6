-- uses: rfm_segment_revenue, monthly_revenue_rolling, category_margin, repeat_rate_by_rating
-- uses: conversion_by_country_device, revenue_forecast, cleaning_impact_top_products
-- uses: sales, daily_demand_profile
WITH leaders AS (
    SELECT product_id
    FROM sales
    GROUP BY product_id
    ORDER BY coalesce(sum(net_revenue), 0) DESC, product_id
    LIMIT 3
),
bins AS (
    SELECT 30 * mean_daily_demand + unnest(range(-18, 30, 2)) * std_daily_demand AS bin_high
    FROM daily_demand_profile
    JOIN leaders USING (product_id)
    WHERE std_daily_demand > 0
),
totals (dataset, row_count, amount) AS (
    SELECT 'rfm_segment_revenue', count(*), sum(monetary) FROM rfm_segment_revenue
    UNION ALL
    SELECT 'monthly_revenue_rolling', count(*), sum(net_revenue) FROM monthly_revenue_rolling
    UNION ALL
    SELECT 'category_margin', count(*), sum(profit) FROM category_margin
    UNION ALL
    SELECT 'repeat_rate_by_rating', count(*), sum(review_count) FROM repeat_rate_by_rating
    UNION ALL
    SELECT 'conversion_by_country_device', count(*), sum(purchasing_customers)
    FROM conversion_by_country_device
    UNION ALL
    SELECT 'revenue_forecast', count(*), sum(predicted_revenue) FROM revenue_forecast
    UNION ALL
    SELECT 'lead_time_demand_histogram', count(*), sum(bin_high) FROM bins
    UNION ALL
    SELECT 'cleaning_impact_top_products', count(*), sum(revenue) FROM cleaning_impact_top_products
)
SELECT dataset, row_count, coalesce(amount, 0)::DOUBLE AS control_total FROM totals
