-- needs: clean_customers, clean_orders, first_orders, conform_orders, orders_enriched_fact
WITH reasons AS (
    SELECT 'customer' AS entity, _seq,
           CASE WHEN coalesce(customer_id, name, email, country, signup_date) IS NULL THEN 'blank' WHEN customer_id IS NULL THEN 'no_id'
                WHEN _seq NOT IN (SELECT _seq FROM clean_customers) THEN 'repeat' END AS reason,
           []::VARCHAR[] AS lost
    FROM customer_master
    UNION ALL
    SELECT 'order', _seq,
           CASE WHEN order_id IS NULL THEN 'no_id' WHEN customer_id IS NULL THEN 'no_customer'
                WHEN _seq NOT IN (SELECT _seq FROM clean_orders) THEN 'bad_date' WHEN _seq NOT IN (SELECT _seq FROM first_orders) THEN 'repeat'
                WHEN _seq NOT IN (SELECT _seq FROM conform_orders) THEN 'unknown_customer' END,
           list_filter([CASE WHEN amount IS NOT NULL AND TRY_CAST(amount AS DECIMAL(18,2)) IS NULL THEN 'amount' END,
                        CASE WHEN order_id IN (SELECT order_id FROM orders_enriched_fact WHERE amount IS NOT NULL AND amount_usd IS NULL) THEN 'amount_usd' END],
                       lambda x: x IS NOT NULL)
    FROM order_feed
    UNION ALL
    SELECT 'payment', _seq,
           CASE WHEN order_id IS NULL THEN 'no_id' WHEN order_id NOT IN (SELECT order_id FROM conform_orders) THEN 'unknown_order' END,
           list_filter([CASE WHEN payment_date IS NOT NULL AND coalesce(
                            try_strptime(trim(payment_date), '%Y-%m-%d'), try_strptime(trim(payment_date), '%Y/%m/%d'),
                            try_strptime(trim(payment_date), '%d/%m/%Y'), try_strptime(trim(payment_date), '%d-%m-%Y'),
                            try_strptime(trim(payment_date), '%m/%d/%Y'), try_strptime(trim(payment_date), '%m-%d-%Y')) IS NULL THEN 'payment_date' END,
                        CASE WHEN paid_amount IS NOT NULL AND TRY_CAST(replace(trim(paid_amount), ',', '') AS DECIMAL(18,2)) IS NULL THEN 'paid_amount' END],
                       lambda x: x IS NOT NULL)
    FROM payment_sheet
)
SELECT entity, _seq, reason, CASE WHEN reason IS NULL THEN lost ELSE [] END AS lost
FROM reasons WHERE reason IS NOT NULL OR len(lost) > 0
