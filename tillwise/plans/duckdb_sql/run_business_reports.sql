-- uses: category_revenue, top_customers_by_spend, monthly_revenue_trend, category_return_rate
-- uses: customers_active_every_quarter, top_rated_products, buyer_sessions_by_device
-- uses: product_rank_in_category, payment_share_by_country, age_group_performance
WITH totals (report, row_count, amount) AS (
    SELECT 'category_revenue', count(*), sum(total_revenue) FROM category_revenue
    UNION ALL
    SELECT 'top_customers_by_spend', count(*), sum(lifetime_spend) FROM top_customers_by_spend
    UNION ALL
    SELECT 'monthly_revenue_trend', count(*), sum(monthly_revenue) FROM monthly_revenue_trend
    UNION ALL
    SELECT 'category_return_rate', count(*), sum(return_items) FROM category_return_rate
    UNION ALL
    SELECT 'customers_active_every_quarter', count(*), sum(quarters_active)
    FROM customers_active_every_quarter
    UNION ALL
    SELECT 'top_rated_products', count(*), sum(review_count) FROM top_rated_products
    UNION ALL
    SELECT 'buyer_sessions_by_device', count(*), sum(total_sessions) FROM buyer_sessions_by_device
    UNION ALL
    SELECT 'product_rank_in_category', count(*), sum(total_revenue) FROM product_rank_in_category
    UNION ALL
    SELECT 'payment_share_by_country', count(*), sum(method_order_count)
    FROM payment_share_by_country
    UNION ALL
    SELECT 'age_group_performance', count(*), sum(net_revenue) FROM age_group_performance
)
SELECT report, row_count, coalesce(amount, 0)::DOUBLE AS control_total FROM totals
