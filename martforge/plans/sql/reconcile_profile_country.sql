-- needs: country_flagged
SELECT customer_id, segment, kyc_status, risk_score,
       CASE WHEN mismatch THEN master_country ELSE country_iso2 END AS country_iso2,
       effective_from, effective_to, is_current, updated_at, _seq
FROM country_flagged
