-- uses: finite_items
SELECT *, quantity * unit_price::DECIMAL(24, 7) * (1 - discount::DECIMAL(9, 4)) AS revenue
FROM finite_items
