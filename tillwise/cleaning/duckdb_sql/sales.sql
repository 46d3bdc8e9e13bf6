-- uses: clean_order_items, sold_orders, price_list
SELECT
    order_item_id, order_id, customer_id, product_id, order_date, category,
    quantity, line.unit_price, discount,
    quantity * line.unit_price::DECIMAL(24, 7) * (1 - discount::DECIMAL(9, 4)) AS net_revenue,
    quantity * cost::DECIMAL(24, 7) AS cogs,
    net_revenue - cogs AS profit
FROM clean_order_items AS line
JOIN sold_orders USING (order_id)
JOIN price_list USING (product_id)
