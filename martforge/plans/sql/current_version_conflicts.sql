-- needs: repair_profile_overlaps
SELECT customer_id, count(*) FILTER (WHERE effective_to IS NULL) AS open_versions,
       count(*) FILTER (WHERE is_current) AS current_versions
FROM repair_profile_overlaps GROUP BY customer_id
HAVING count(*) FILTER (WHERE effective_to IS NULL) > 1 OR count(*) FILTER (WHERE is_current) > 1
