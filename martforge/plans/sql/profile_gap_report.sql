-- needs: repair_profile_overlaps
SELECT customer_id, _seq, effective_to, next_effective_from,
       CAST(date_diff('day', CAST(effective_to AS DATE), CAST(next_effective_from AS DATE)) AS INTEGER) AS gap_days
FROM (
    SELECT *, lead(effective_from) OVER (PARTITION BY customer_id ORDER BY effective_from, _seq) AS next_effective_from
    FROM repair_profile_overlaps
)
WHERE effective_to IS NOT NULL AND next_effective_from IS NOT NULL AND effective_to < next_effective_from
