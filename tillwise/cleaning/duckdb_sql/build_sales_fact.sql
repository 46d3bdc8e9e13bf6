-- uses: sales
SELECT * REPLACE (
    net_revenue::DOUBLE AS net_revenue, cogs::DOUBLE AS cogs, profit::DOUBLE AS profit
)
FROM sales
