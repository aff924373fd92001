-- needs: conform_orders
SELECT order_id, CAST(pos AS INTEGER) AS line_no, item.sku AS sku, item.qty AS qty, item.unit_price AS unit_price,
       round(CAST(item.qty AS DECIMAL(10,0)) * CAST(item.unit_price AS DECIMAL(27,16)), 2)::DECIMAL(18,2) AS line_value
FROM (
    SELECT order_id, unnest(items) AS item, unnest(generate_series(1, len(items))) AS pos
    FROM conform_orders WHERE items IS NOT NULL AND len(items) > 0
)
