-- needs: orders_rated, conform_payments
-- Every order on every day from its first, with what was paid by then.
WITH owed AS (
    SELECT order_id, CAST(order_date AS DATE) AS day, CAST(amount * 100 AS BIGINT) AS cents, r FROM orders_rated WHERE amount > 0
), paid AS (
    SELECT order_id, greatest(coalesce(payment_date, day), day) AS day, CAST(coalesce(sum(paid_amount), 0) * 100 AS BIGINT) AS cents
    FROM conform_payments JOIN owed USING (order_id) GROUP BY ALL
), steps AS (
    SELECT order_id, day, sum(cents) OVER (PARTITION BY order_id ORDER BY day) AS cents,
           lead(day) OVER (PARTITION BY order_id ORDER BY day) AS until
    FROM (SELECT order_id, day, sum(cents) AS cents FROM (SELECT * FROM paid UNION ALL SELECT order_id, day, 0 FROM owed) GROUP BY ALL)
), days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS report_date FROM steps
)
SELECT report_date, count(*) FILTER (debt > 0) AS open_orders,
       CAST(coalesce(sum(CASE WHEN r > 0 THEN (20000 * debt + r) // (2 * r) END), 0) / 100::DECIMAL(38,2) AS DECIMAL(38,2)) AS outstanding_usd
FROM (
    SELECT report_date, r, CAST(greatest(owed.cents - steps.cents, 0) AS HUGEINT) AS debt
    FROM days JOIN steps ON report_date >= day AND (until IS NULL OR report_date < until) JOIN owed USING (order_id)
)
GROUP BY report_date
