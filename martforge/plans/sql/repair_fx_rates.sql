-- needs: fx_flagged
-- Day x series grid, spikes nulled, gaps IMPUTED, rates filled forward then from the first later rate.
SELECT rate_date, base_currency, quote_currency,
       coalesce(last_value(fx_rate IGNORE NULLS) OVER (PARTITION BY base_currency, quote_currency ORDER BY rate_date
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(fx_rate IGNORE NULLS) OVER (PARTITION BY base_currency, quote_currency ORDER BY rate_date
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS fx_rate,
       source, ingested_at
FROM (
    SELECT g.rate_date, g.base_currency, g.quote_currency,
           CASE WHEN o.spike THEN NULL ELSE o.fx_rate END AS fx_rate,
           CASE WHEN o.present IS NULL THEN 'IMPUTED' ELSE o.source END AS source,
           o.ingested_at
    FROM (
        SELECT s.base_currency, s.quote_currency, CAST(d.day AS DATE) AS rate_date
        FROM (SELECT DISTINCT base_currency, quote_currency FROM fx_flagged) s,
             (SELECT unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY)) AS day FROM fx_flagged) d
    ) g
    LEFT JOIN (SELECT *, true AS present FROM fx_flagged) o
      ON o.rate_date = g.rate_date AND o.base_currency IS NOT DISTINCT FROM g.base_currency
     AND o.quote_currency IS NOT DISTINCT FROM g.quote_currency
)
