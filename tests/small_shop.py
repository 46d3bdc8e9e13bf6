"""A shop dataset small enough to verify by hand. All names and addresses are fictional."""

# The price quartiles are 20 and 40, so the upper IQR fence is 70.
PRODUCTS = [
    (1, "Kettle", "Home", None, 10.0, 4.0),
    (2, "Pan", "Home", None, 20.0, 15.0),
    (3, "Boot", "Shoes", None, 30.0, 10.0),
    (4, "Clog", "Shoes", None, 40.0, None),
    (5, "A very long slipper name", "Shoes", None, 900.0, 50.0),
    (6, "Mystery"),
]
CUSTOMERS = [
    (1, "Ana Dor", "ana@x.example", "2024-01-05", "Aford", "Orv", 24, "F"),
    (2, "Bo Vek", "bo@x.example", "2024-01-20", "Aford", "Orv", 25, "M"),
    (3, "Cy Lun", "cy@x.example", "2024-03-01", None, "Tal", 61, None),
    (4, "Di Mar", None, None, "Brel", "Tal", None, "F"),
]
ORDERS = [
    (10, 1, "2024-01-10 10:00:00", "completed", "card"),
    (11, 2, "2024-02-10 10:00:00", "completed", "card"),
    (12, 1, "2024-10-01 00:00:00", "returned", "cash"),
    (13, 3, "2024-11-10 10:00:00", "completed", None),
    (14, 2, "2024-11-11 10:00:00", "cancelled", "card"),
    (15, 99, "unknown", "pending", "cash"),
]
ORDER_LINES = [
    (1, 10, 1, 2, 10.0, 0.0),  # Revenue: 20
    (2, 10, 1, 2, 10.0, 0.0),  # Duplicate of the previous line.
    (3, 10, 3, 1, 30.0, 0.0),  # Revenue: 30
    (4, 11, 1, 1, 12.0, 0.0),  # Revenue: 12 (10 after price capping)
    (5, 11, 2, 4, 20.0, 0.35),  # Revenue: 52
    (6, 12, 3, -1, 30.0, 0.0),  # Revenue: -30
    (7, 12, 2, 1, 20.0, None),  # Revenue: null
    (8, 13, 5, 1, 900.0, 0.1),  # Revenue: 810 (63 after price capping)
    (9, 14, 4, 1, 40.0, 0.0),  # Revenue: 40 (cancelled order)
    (10, 15, 77, 1, 5.0, 0.0),  # References an unknown product.
    (11, 88, 6, 1, 7.0, 0.0),  # Revenue: 7 (unknown order)
]
REVIEWS = [
    *[(n, 1, None, 5 if n else 4) for n in range(15)],
    *[(20 + n, 2, None, 5) for n in range(14)],
    (100, 2, 1, 6, "2024-07-03"),  # Exactly 90 days before the reviewer's next order.
    (101, 3, 2, 5, "2024-02-10"),
    (102, 3, 3, 1, "2024-10-20"),
    (103, 77, 99, 0),
    (104, 77, 99, 3),
]
SESSIONS = [
    (1, 1, "2024-01-10 10:00:00", "mobile", 1.0, 2),
    (2, 1, "2024-01-10 10:00:00", "desktop", 2.5, None),
    (3, 2, "2024-02-09 23:00:00", "mobile", 1.01, 5),
    (4, 3, "2024-11-10 10:00:01", None, None, 1),
    (5, 4, "2024-13-01 00:00:00", "mobile", 9.0, 9),
    (6, 55, None, "tablet", 3.0, 3),
]
LEGACY_ROWS = [
    (1, "ana dor", "ANA@x.example", "5-Jan-2024", "Brel", "gold"),
    (2, "Bo Vekk", None, "02/30/2024", "aford"),
    (3, "Bo Vek", "old@x.example", "January 20, 2024", "Aford", "silver"),
    (4, "B. Vek", "old@x.example", "2024-1-2"),
    (5, "Test Person", "cy@x.example", "03/04/2021"),
]
# The median stock is 9.
CATALOG = [
    (1, " KETTLE", "Home", 8.0, 4.0, 2),
    (1, "Kettle", "Garden", 10.0, 5.0, 9),
    (2, "Frying pan", None, None, 0.0, 30),
    (5, None, "Shoes", 45.0, 50.0, None),
    (99, "Hat", "Hats", 1.0, 1.0, 7),
    (None, "Cap", "Hats", 1.0, 1.0, 100),
]
TABLES = {
    "products": PRODUCTS,
    "shop_customers": CUSTOMERS,
    "shop_orders": ORDERS,
    "order_items": ORDER_LINES,
    "reviews": REVIEWS,
    "web_sessions": SESSIONS,
    "legacy_customers": LEGACY_ROWS,
    "supplier_catalog": CATALOG,
}
