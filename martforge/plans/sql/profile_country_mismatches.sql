-- needs: country_flagged
SELECT customer_id, segment, kyc_status, risk_score, country_iso2, effective_from, effective_to, is_current,
       updated_at, _seq, 'INCONSISTENT_COUNTRY' AS issue
FROM country_flagged WHERE mismatch
