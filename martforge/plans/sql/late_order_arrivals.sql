-- needs: clean_orders
SELECT _seq, order_id, order_date, high_water, CAST(date_diff('day', CAST(order_date AS DATE), CAST(high_water AS DATE)) AS INTEGER) AS days_late
FROM (
    SELECT *, max(order_date) OVER (ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM clean_orders
)
WHERE high_water IS NOT NULL AND order_date < high_water - INTERVAL 7 DAY
