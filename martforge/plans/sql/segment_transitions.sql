-- needs: repair_profile_overlaps
SELECT strftime(effective_from, '%Y_%m') AS month, from_segment, segment AS to_segment, count(*) AS transitions
FROM (
    SELECT *, lag(segment) OVER w AS from_segment, row_number() OVER w AS n
    FROM repair_profile_overlaps
    WINDOW w AS (PARTITION BY customer_id ORDER BY effective_from, _seq)
)
WHERE n > 1 AND from_segment IS DISTINCT FROM segment
GROUP BY ALL
