SELECT customer_id, device
FROM web_sessions
WHERE device IS NOT NULL
GROUP BY customer_id, device
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, device) = 1
