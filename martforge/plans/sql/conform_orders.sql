-- needs: first_orders, conform_customers
SELECT order_id, customer_id, order_date, amount, currency, status, items, _seq
FROM first_orders WHERE customer_id IN (SELECT customer_id FROM conform_customers)
