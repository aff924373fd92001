-- needs: reconcile_profile_country
SELECT *, coalesce(effective_to > next_effective_from, false) AS overlap
FROM (
    SELECT *, lead(effective_from) OVER (PARTITION BY customer_id ORDER BY effective_from, _seq) AS next_effective_from
    FROM reconcile_profile_country
)
