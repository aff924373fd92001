-- needs: conform_payments
SELECT strftime(payment_date, '%Y_%m') AS pay_month, payment_method, count(*) AS lines,
       CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(38,2)) AS paid
FROM conform_payments GROUP BY ALL
