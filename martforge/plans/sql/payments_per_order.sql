-- needs: conform_payments
SELECT order_id, CAST(sum(paid_amount) AS DECIMAL(28,2)) AS total_paid_amount, max(payment_date) AS last_payment_date,
       count(*) AS payment_count
FROM conform_payments GROUP BY order_id
