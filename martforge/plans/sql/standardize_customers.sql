-- needs: conform_customers
SELECT customer_id, name, email, country, signup_date,
       list_filter([CASE WHEN has_email AND email IS NULL THEN 'email' END, CASE WHEN has_country AND country IS NULL THEN 'country' END,
                    CASE WHEN has_date AND signup_date IS NULL THEN 'signup_date' END], lambda x: x IS NOT NULL) AS unread
FROM (
    SELECT customer_id, nullif(regexp_replace(trim(name, ' '), ' +', ' ', 'g'), '') AS name,
           CASE WHEN len(string_split(email, '@')) = 2 AND NOT list_contains(string_split(trim(email, ' '), '@'), '') THEN lower(trim(email, ' ')) END AS email,
           CASE replace(lower(trim(country, ' ')), '.', '')
               WHEN 'us' THEN 'US' WHEN 'usa' THEN 'US' WHEN 'united states' THEN 'US'
               WHEN 'in' THEN 'IN' WHEN 'ind' THEN 'IN' WHEN 'india' THEN 'IN'
               WHEN 'gb' THEN 'GB' WHEN 'uk' THEN 'GB' WHEN 'united kingdom' THEN 'GB'
               WHEN 'es' THEN 'ES' WHEN 'spain' THEN 'ES' WHEN 'fr' THEN 'FR' WHEN 'france' THEN 'FR'
               WHEN 'de' THEN 'DE' WHEN 'germany' THEN 'DE' WHEN 'deutschland' THEN 'DE' END AS country,
           CAST(coalesce(
               try_strptime(trim(signup_date, ' '), '%d-%b-%Y'), try_strptime(trim(signup_date, ' '), '%Y-%m-%d'), try_strptime(trim(signup_date, ' '), '%Y/%m/%d'),
               try_strptime(trim(signup_date, ' '), '%m-%d-%Y'), try_strptime(trim(signup_date, ' '), '%d/%m/%Y')) AS DATE) AS signup_date,
           email IS NOT NULL AS has_email, country IS NOT NULL AS has_country, signup_date IS NOT NULL AS has_date
    FROM conform_customers
)
