-- needs: clean_customers
-- Profile versions with the master's country and the mismatch flag.
SELECT p.*, m.country AS master_country,
       (m.country IS NOT NULL AND (p.country_iso2 IS NULL OR p.country_iso2 <> m.country)) AS mismatch
FROM profile_history p
LEFT JOIN (SELECT customer_id, country FROM clean_customers WHERE customer_id IS NOT NULL) m USING (customer_id)
