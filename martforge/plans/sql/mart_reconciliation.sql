-- needs: daily_metrics_mart, orders_enriched_fact
WITH f AS (
    SELECT CAST(order_date AS DATE) AS report_date, CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(38,2)) AS fact_revenue_usd
    FROM orders_enriched_fact GROUP BY ALL
)
SELECT coalesce(m.report_date, f.report_date) AS report_date, m.total_revenue_usd AS mart_revenue_usd, f.fact_revenue_usd,
       (f.report_date IS NOT NULL AND m.report_date IS NULL) AS mart_rows_missing,
       CAST(m.total_revenue_usd - f.fact_revenue_usd AS DECIMAL(38,2)) AS difference
FROM daily_metrics_mart m FULL JOIN f ON m.report_date = f.report_date
