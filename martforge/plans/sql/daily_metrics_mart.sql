-- needs: fact_exposure
WITH seg AS (
    SELECT CAST(order_date AS DATE) AS report_date, segment, coalesce(sum(amount_usd), 0) AS usd
    FROM fact_exposure WHERE segment IS NOT NULL GROUP BY ALL
), top AS (
    SELECT report_date, segment FROM (
        SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY usd DESC, segment ASC) AS rn FROM seg
    ) WHERE rn = 1
)
SELECT d.report_date,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_revenue_raw,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(38,2)) AS total_revenue_usd,
       CAST(coalesce(sum(paid), 0) AS DECIMAL(38,2)) AS paid_exposure,
       CAST(coalesce(sum(unpaid), 0) AS DECIMAL(38,2)) AS unpaid_exposure,
       CAST(coalesce(sum(high), 0) AS DECIMAL(38,2)) AS high_risk_unpaid_amounts,
       coalesce(any_value(t.segment), 'N/A') AS top_segment_by_revenue
FROM (SELECT *, CAST(order_date AS DATE) AS report_date FROM fact_exposure) d
LEFT JOIN top t USING (report_date)
GROUP BY d.report_date
