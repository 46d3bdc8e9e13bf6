-- uses: rfm_runs
SELECT
    earlier.rfm_segment AS from_segment,
    later.rfm_segment AS to_segment,
    count(*) AS customer_count,
    sum(earlier.monetary)::DOUBLE AS monetary_before,
    sum(later.monetary)::DOUBLE AS monetary_after
FROM rfm_runs AS earlier
JOIN rfm_runs AS later USING (customer_id)
WHERE earlier.run = 'earlier' AND later.run = 'established'
GROUP BY ALL
