-- needs: clean_orders
SELECT order_id, count(*) AS copies,
       count(DISTINCT (customer_id, order_date, amount, currency, status, items)) AS distinct_versions,
       min(_seq) AS first_seq, first(amount ORDER BY _seq) AS first_amount
FROM clean_orders GROUP BY order_id HAVING count(*) > 1
