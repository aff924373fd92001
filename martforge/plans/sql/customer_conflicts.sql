SELECT customer_id, count(*) AS copies,
       count(DISTINCT (name, email, country, signup_date)) AS distinct_versions, min(_seq) AS kept_seq
FROM customer_master
WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) > 1
