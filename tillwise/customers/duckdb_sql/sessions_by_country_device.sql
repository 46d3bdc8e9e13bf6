SELECT country, device, count(*) AS session_count, count(DISTINCT customer_id) AS customer_count
FROM web_sessions
JOIN shop_customers USING (customer_id)
WHERE country IS NOT NULL AND device IS NOT NULL
GROUP BY ALL
