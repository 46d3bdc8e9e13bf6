-- uses: raw_lines, price_list, sold_orders, sales
SELECT
    price_list.category,
    coalesce(sum(revenue), 0)::DOUBLE AS raw_revenue,
    coalesce(sum(revenue) FILTER (sold.order_id IS NOT NULL), 0)::DOUBLE AS after_status,
    coalesce(sum(revenue) FILTER (sales.order_item_id IS NOT NULL), 0)::DOUBLE AS after_dedup,
    coalesce(sum(net_revenue), 0)::DOUBLE AS clean_revenue,
    clean_revenue / nullif(after_status, 0) AS cleaning_ratio
FROM raw_lines AS line
JOIN price_list USING (product_id)
LEFT JOIN sold_orders AS sold ON sold.order_id = line.order_id
LEFT JOIN sales ON sales.order_item_id = line.order_item_id
GROUP BY price_list.category
