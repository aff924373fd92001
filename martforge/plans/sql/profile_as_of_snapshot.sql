-- needs: repair_profile_overlaps
SELECT customer_id, segment, kyc_status, risk_score, effective_from, effective_to, _seq
FROM repair_profile_overlaps
WHERE effective_from <= TIMESTAMP '2024-07-01 00:00:00'
  AND (effective_to IS NULL OR TIMESTAMP '2024-07-01 00:00:00' < effective_to)
