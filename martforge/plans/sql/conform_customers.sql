-- needs: clean_customers
SELECT customer_id, name, email, country, signup_date FROM clean_customers WHERE customer_id IS NOT NULL
