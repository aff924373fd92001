-- needs: conform_orders, payments_per_order
SELECT order_id, amount, paid, CAST(amount - paid AS DECIMAL(29,2)) AS balance,
       CASE WHEN amount IS NULL THEN 'unknown' WHEN paid = 0 THEN 'unpaid' WHEN paid > amount THEN 'overpaid'
            WHEN paid = amount THEN 'paid' ELSE 'part_paid' END AS state
FROM (
    SELECT o.order_id, o.amount, CAST(coalesce(t.total_paid_amount, 0) AS DECIMAL(28,2)) AS paid
    FROM conform_orders o LEFT JOIN payments_per_order t USING (order_id)
)
