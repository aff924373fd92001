-- needs: fx_best_quote_per_day
-- Best quotes with the trailing seven-row median and the spike flag.
SELECT *, coalesce(fx_rate IS NOT NULL AND rolling_median IS NOT NULL AND (
           (rolling_median > 0 AND 2 * abs(CAST(fx_rate AS DECIMAL(28,5)) - CAST(rolling_median AS DECIMAL(28,5))) > CAST(rolling_median AS DECIMAL(28,5)))
           OR (rolling_median = 0 AND fx_rate <> 0)), false) AS spike
FROM (
    SELECT *, quantile_cont(CAST(fx_rate AS DOUBLE), 0.5) OVER (
               PARTITION BY base_currency, quote_currency ORDER BY rate_date
               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_median
    FROM fx_best_quote_per_day
)
