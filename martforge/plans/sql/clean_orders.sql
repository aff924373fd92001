-- Cleaned orders: first date layout giving a real day; rows lacking id, customer or date dropped.
SELECT order_id, customer_id, CAST(d AS TIMESTAMP) AS order_date, CAST(amount AS DECIMAL(18,2)) AS amount,
       currency, status, items, _seq
FROM (
    SELECT *, coalesce(
        try_strptime(trim(order_date), '%Y-%m-%d'), try_strptime(trim(order_date), '%Y/%m/%d'),
        try_strptime(trim(order_date), '%m/%d/%Y'), try_strptime(trim(order_date), '%m-%d-%Y'),
        try_strptime(trim(order_date), '%d/%m/%Y'), try_strptime(trim(order_date), '%d-%m-%Y')) AS d
    FROM order_feed
)
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND d IS NOT NULL
