-- needs: order_lines
SELECT sku, count(DISTINCT order_id) AS orders, CAST(sum(qty) AS BIGINT) AS units,
       CAST(coalesce(sum(line_value), 0) AS DECIMAL(38,2)) AS value
FROM order_lines WHERE sku IS NOT NULL GROUP BY sku
