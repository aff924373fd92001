-- needs: conform_orders, repair_fx_rates
SELECT o.*, CAST(coalesce(x.fx_rate, 1) AS DECIMAL(12,4)) AS fx_rate, CAST(coalesce(x.fx_rate, 1) * 10000 AS BIGINT) AS r
FROM conform_orders o
LEFT JOIN repair_fx_rates x
  ON x.rate_date = CAST(o.order_date AS DATE) AND x.quote_currency = o.currency AND x.base_currency = 'USD'
