SELECT * REPLACE (
    CASE WHEN order_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' AND order_date >= '0001'
        THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS order_date
)
FROM shop_orders
