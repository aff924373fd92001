-- needs: fx_best_quote_per_day, fx_spike_quarantine, repair_fx_rates
WITH d AS (
    SELECT base_currency, quote_currency, rate_date,
           bool_and(source IS NOT DISTINCT FROM 'API_SECONDARY') AS secondary_only
    FROM fx_quotes GROUP BY ALL
), s AS (
    SELECT base_currency, quote_currency, min(rate_date) AS first_date, max(rate_date) AS last_date,
           count(rate_date) AS quoted_days, count(*) FILTER (WHERE rate_date IS NOT NULL AND secondary_only) AS secondary_only_days
    FROM d GROUP BY ALL
)
SELECT s.*,
       coalesce((SELECT count(*) FROM fx_best_quote_per_day b WHERE b.base_currency IS NOT DISTINCT FROM s.base_currency AND b.quote_currency IS NOT DISTINCT FROM s.quote_currency AND b.fx_rate IS NULL), 0) AS null_rate_days,
       coalesce((SELECT count(*) FROM fx_spike_quarantine q WHERE q.base_currency IS NOT DISTINCT FROM s.base_currency AND q.quote_currency IS NOT DISTINCT FROM s.quote_currency), 0) AS spikes,
       coalesce((SELECT count(*) FROM repair_fx_rates r WHERE r.base_currency IS NOT DISTINCT FROM s.base_currency AND r.quote_currency IS NOT DISTINCT FROM s.quote_currency AND r.source = 'IMPUTED'), 0) AS imputed_days,
       coalesce((SELECT count(*) FROM repair_fx_rates r WHERE r.base_currency IS NOT DISTINCT FROM s.base_currency AND r.quote_currency IS NOT DISTINCT FROM s.quote_currency AND r.fx_rate IS NULL), 0) AS unfilled_days
FROM s
