-- needs: orders_enriched_fact
SELECT order_month, count(*) AS fact_rows, CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(38,2)) AS total_amount_usd
FROM orders_enriched_fact GROUP BY order_month
