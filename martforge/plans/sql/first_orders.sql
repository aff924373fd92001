-- needs: clean_orders
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _seq) AS rn FROM clean_orders
) WHERE rn = 1
