-- needs: orders_enriched_fact, repair_fx_rates, fx_best_quote_per_day, fx_spike_quarantine
WITH f AS (
    SELECT CAST(order_date AS DATE) AS d, currency AS c, order_id, coalesce(amount_usd, 0) AS usd,
           row_number() OVER (PARTITION BY order_id ORDER BY segment) > 1 AS again
    FROM orders_enriched_fact
), r AS (
    SELECT f.*, EXISTS (SELECT 1 FROM repair_fx_rates x WHERE x.rate_date = d AND x.base_currency = 'USD' AND x.quote_currency = c AND x.fx_rate IS NOT NULL) AS rated,
           EXISTS (SELECT 1 FROM fx_best_quote_per_day b WHERE b.rate_date = d AND b.base_currency = 'USD' AND b.quote_currency = c AND b.fx_rate IS NOT NULL) AS quoted,
           EXISTS (SELECT 1 FROM fx_spike_quarantine s WHERE s.rate_date = d AND s.base_currency = 'USD' AND s.quote_currency = c) AS spiked
    FROM f
)
SELECT d AS report_date, count(*) AS fact_rows,
       count(*) FILTER (WHERE NOT rated AND c IS DISTINCT FROM 'USD') AS assumed_rows,
       CAST(coalesce(sum(usd) FILTER (WHERE NOT rated AND c IS DISTINCT FROM 'USD'), 0) AS DECIMAL(38,2)) AS assumed_usd,
       count(*) FILTER (WHERE rated AND (spiked OR NOT quoted)) AS repaired_rows,
       CAST(coalesce(sum(usd) FILTER (WHERE rated AND (spiked OR NOT quoted)), 0) AS DECIMAL(38,2)) AS repaired_usd,
       count(*) FILTER (WHERE again) AS repeated_rows,
       CAST(coalesce(sum(usd) FILTER (WHERE again), 0) AS DECIMAL(38,2)) AS repeated_usd
FROM r GROUP BY d
