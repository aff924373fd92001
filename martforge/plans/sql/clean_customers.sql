-- Cleaned customer master: blank lines dropped, first loaded row per id.
SELECT customer_id, name, email, country, signup_date, _seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _seq) AS rn
    FROM customer_master
    WHERE NOT (customer_id IS NULL AND name IS NULL AND email IS NULL AND country IS NULL AND signup_date IS NULL)
)
WHERE rn = 1
