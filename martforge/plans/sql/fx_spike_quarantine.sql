-- needs: fx_flagged
SELECT rate_date, base_currency, quote_currency, fx_rate, source, ingested_at, rolling_median, 'FX_SPIKE' AS issue
FROM fx_flagged WHERE spike
