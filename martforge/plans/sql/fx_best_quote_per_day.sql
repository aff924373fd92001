-- One quote per day and pair: source in binary order (nulls last), then lowest _seq.
SELECT rate_date, base_currency, quote_currency, CAST(fx_rate AS DECIMAL(12,4)) AS fx_rate, source, ingested_at, _seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY rate_date, base_currency, quote_currency
                                 ORDER BY source ASC NULLS LAST, _seq) AS rn
    FROM fx_quotes
)
WHERE rn = 1
