-- Cleaned payment lines: rows with an order id, as delivered.
SELECT order_id, payment_date, payment_method, paid_amount, _seq FROM payment_sheet WHERE order_id IS NOT NULL
