-- uses: daily_units
SELECT
    product_id,
    count(day)::INTEGER AS calendar_days,
    coalesce(sum(units), 0)::BIGINT AS total_units,
    (count(*) FILTER (units > 0))::INTEGER AS days_with_demand,
    coalesce(avg(units), 0) AS mean_daily_demand,
    coalesce(stddev_pop(units), 0) AS std_daily_demand
FROM products
LEFT JOIN daily_units USING (product_id)
GROUP BY ALL
