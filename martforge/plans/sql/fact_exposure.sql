-- needs: orders_enriched_fact, payments_per_order
SELECT *, CASE WHEN risk_score > 80 THEN unpaid ELSE 0 END AS high
FROM (
    SELECT f.*, coalesce(t.total_paid_amount, 0) AS paid,
           CASE WHEN f.amount - coalesce(t.total_paid_amount, 0) < 0 THEN 0
                ELSE f.amount - coalesce(t.total_paid_amount, 0) END AS unpaid
    FROM orders_enriched_fact f LEFT JOIN payments_per_order t USING (order_id)
)
