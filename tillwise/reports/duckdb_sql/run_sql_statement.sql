-- uses: order_outcomes_by_payment
-- The example that is run when the analyst gives no statement.
SELECT * FROM order_outcomes_by_payment
