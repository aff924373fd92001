-- needs: clean_payments, conform_orders
SELECT row_number() OVER (ORDER BY _seq) AS payment_id, order_id,
       CAST(coalesce(
           try_strptime(trim(payment_date), '%Y-%m-%d'), try_strptime(trim(payment_date), '%Y/%m/%d'),
           try_strptime(trim(payment_date), '%d/%m/%Y'), try_strptime(trim(payment_date), '%d-%m-%Y'),
           try_strptime(trim(payment_date), '%m/%d/%Y'), try_strptime(trim(payment_date), '%m-%d-%Y')) AS DATE) AS payment_date,
       payment_method,
       TRY_CAST(replace(trim(paid_amount), ',', '') AS DECIMAL(18,2)) AS paid_amount
FROM clean_payments
WHERE order_id IN (SELECT order_id FROM conform_orders)
