-- uses: finite_items
SELECT min(order_item_id) AS order_item_id, order_id, product_id, quantity, unit_price, discount
FROM finite_items
GROUP BY ALL
