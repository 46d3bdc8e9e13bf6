-- uses: sales
WITH spenders AS (
    SELECT customer_id, coalesce(sum(net_revenue), 0) AS spend
    FROM shop_customers
    LEFT JOIN sales USING (customer_id)
    GROUP BY ALL
)
SELECT
    customer_id,
    spend::DOUBLE AS net_spend,
    row_number() OVER ranking AS spend_rank,
    spend_rank / count(*) OVER () AS customer_share,
    (sum(spend) OVER ranking)::DOUBLE AS cumulative_spend,
    cumulative_spend / nullif(sum(spend) OVER (), 0) AS revenue_share
FROM spenders
WINDOW ranking AS (ORDER BY spend DESC, customer_id)
