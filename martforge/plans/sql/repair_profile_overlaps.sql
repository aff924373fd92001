-- needs: overlap_flagged
SELECT customer_id, segment, kyc_status, risk_score, country_iso2, effective_from,
       CASE WHEN overlap THEN next_effective_from ELSE effective_to END AS effective_to,
       is_current, updated_at, _seq
FROM overlap_flagged
