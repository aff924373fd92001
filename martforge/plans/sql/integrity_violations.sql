-- needs: conform_customers, conform_orders, conform_payments, repair_profile_overlaps
SELECT 'customer_profile' AS table_name, 'null_key' AS kind, CAST(NULL AS VARCHAR) AS key_value, count(*) AS rows
FROM repair_profile_overlaps WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'customer_profile', 'missing_parent', customer_id, count(*)
FROM repair_profile_overlaps WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM conform_customers)
GROUP BY customer_id
UNION ALL
SELECT 'customer_profile', 'open_versions', customer_id, count(*) FILTER (WHERE effective_to IS NULL)
FROM repair_profile_overlaps GROUP BY customer_id HAVING count(*) FILTER (WHERE effective_to IS NULL) > 1
UNION ALL
SELECT 'customer_profile', 'current_versions', customer_id, count(*) FILTER (WHERE is_current)
FROM repair_profile_overlaps GROUP BY customer_id HAVING count(*) FILTER (WHERE is_current) > 1
