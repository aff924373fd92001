-- needs: first_orders, conform_customers, clean_payments, conform_orders
SELECT 'order' AS entity, _seq, customer_id AS ref_id FROM first_orders
WHERE customer_id NOT IN (SELECT customer_id FROM conform_customers)
UNION ALL
SELECT 'payment' AS entity, _seq, order_id AS ref_id FROM clean_payments
WHERE order_id NOT IN (SELECT order_id FROM conform_orders)
