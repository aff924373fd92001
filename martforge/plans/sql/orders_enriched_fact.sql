-- needs: conform_orders, repair_profile_overlaps, repair_fx_rates
-- USD cents are computed in integers: sign(a) * ((20000 |a| + r) div 2r) rounds half away from zero.
SELECT order_id, customer_id, order_date, amount, currency, status, segment, kyc_status, risk_score, fx_rate,
       CASE WHEN amount IS NULL OR fx_rate = 0 THEN NULL
            ELSE CAST(sign(a) * ((20000 * abs(a) + r) // (2 * r)) AS DECIMAL(18,0)) / 100 END::DECIMAL(18,2) AS amount_usd,
       strftime(order_date, '%Y_%m') AS order_month
FROM (
    SELECT o.*, p.segment, p.kyc_status, p.risk_score,
           CAST(coalesce(x.fx_rate, 1) AS DECIMAL(12,4)) AS fx_rate,
           CAST(o.amount * 100 AS BIGINT) AS a,
           CAST(coalesce(x.fx_rate, 1) * 10000 AS BIGINT) AS r
    FROM conform_orders o
    LEFT JOIN repair_profile_overlaps p
      ON p.customer_id = o.customer_id AND p.effective_from <= o.order_date
     AND (p.effective_to IS NULL OR o.order_date < p.effective_to)
    LEFT JOIN repair_fx_rates x
      ON x.rate_date = CAST(o.order_date AS DATE) AND x.quote_currency = o.currency AND x.base_currency = 'USD'
)
