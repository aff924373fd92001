-- needs: overlap_flagged
SELECT customer_id, segment, kyc_status, risk_score, country_iso2, effective_from, effective_to, is_current,
       updated_at, _seq, next_effective_from, 'OVERLAPPING_SCD2' AS issue
FROM overlap_flagged WHERE overlap
