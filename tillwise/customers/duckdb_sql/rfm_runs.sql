-- uses: sales, rfm_measures
-- Three segmentations at once: both scales today, and the established one before October 2024.
WITH earlier_sales AS (SELECT * FROM sales WHERE order_date < '2024-10-01'),
measures AS (
    SELECT unnest(['established', 'documented']) AS run, * FROM rfm_measures
    UNION ALL
    SELECT
        'earlier',
        customer_id,
        coalesce(
            date_diff('second', max(order_date), (SELECT max(order_date) FROM earlier_sales)), 0
        ) // 86400,
        count(DISTINCT order_id),
        coalesce(sum(net_revenue), 0)
    FROM shop_customers
    LEFT JOIN earlier_sales USING (customer_id)
    GROUP BY customer_id
),
flagged AS (SELECT *, if(run = 'documented', frequency, recency) > 0 AS is_buyer FROM measures),
cutoffs AS (
    SELECT
        run,
        max(recency) + 365 AS stand_in,
        quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) FILTER (is_buyer) AS r,
        quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) FILTER (frequency > 0) AS f,
        quantile_cont(monetary::DOUBLE, [0.2, 0.4, 0.6, 0.8]) FILTER (monetary > 0) AS m
    FROM flagged
    GROUP BY run
)
SELECT
    run,
    customer_id,
    if(is_buyer, own.recency, stand_in)::INTEGER AS recency,
    frequency,
    monetary,
    if(
        is_buyer,
        if(run = 'documented', 5, 6) - len([c FOR c IN r IF c <= own.recency + 1e-9]),
        1
    )::INTEGER AS r_score,
    if(frequency > 0, 1 + len([c FOR c IN f IF c <= frequency + 1e-9]), 1)::INTEGER AS f_score,
    if(monetary > 0, 1 + len([c FOR c IN m IF c <= monetary + 1e-9]), 1)::INTEGER AS m_score,
    r_score + f_score + m_score AS rfm_score,
    CASE
        WHEN rfm_score >= 12 THEN 'Champions'
        WHEN rfm_score >= 9 THEN 'Loyal Customers'
        WHEN rfm_score >= 7 THEN 'Potential Loyalists'
        WHEN rfm_score >= 5 THEN 'At Risk'
        ELSE 'Lost Customers'
    END AS rfm_segment
FROM flagged AS own
JOIN cutoffs USING (run)
