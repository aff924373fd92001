-- needs: repair_profile_overlaps
SELECT row_number() OVER (ORDER BY _seq) AS profile_id, customer_id, segment, kyc_status, risk_score, country_iso2,
       effective_from, effective_to, is_current, updated_at
FROM repair_profile_overlaps
