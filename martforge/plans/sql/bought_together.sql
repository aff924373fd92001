-- needs: order_lines
WITH l AS (SELECT DISTINCT order_id, sku FROM order_lines WHERE sku IS NOT NULL),
     p AS (SELECT a.sku, b.sku AS other_sku, count(*) AS orders FROM l a JOIN l b ON a.order_id = b.order_id AND a.sku <> b.sku GROUP BY ALL)
SELECT sku, CAST(rank AS INTEGER) AS rank, other_sku, orders, orders / (SELECT count(*) FROM l WHERE l.sku = t.sku) AS share
FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY orders DESC, other_sku) AS rank FROM p) t
WHERE rank <= 10
