-- needs: repair_fx_rates
SELECT base_currency, quote_currency, strftime(rate_date, '%Y_%m') AS month, count(*) AS days,
       count(*) FILTER (WHERE source = 'IMPUTED') AS imputed_days, avg(CAST(fx_rate AS DOUBLE)) AS avg_rate,
       min(fx_rate) AS min_rate, max(fx_rate) AS max_rate
FROM repair_fx_rates GROUP BY ALL
