-- needs: conform_customers, conform_profiles
SELECT c.customer_id, c.name, c.email, c.country, c.signup_date, p.segment, p.risk_score, p.kyc_status
FROM conform_customers c LEFT JOIN conform_profiles p ON p.customer_id = c.customer_id AND p.is_current
