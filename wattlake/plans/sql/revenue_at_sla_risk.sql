-- uses: capacity_summary, distinct_billing_lines
SELECT customer, month, coalesce(sum(daily_revenue_usd), 0) AS revenue_usd,
       coalesce(sum(daily_revenue_usd) FILTER (sla_tier = 'at_risk'), 0) AS at_risk_revenue_usd,
       coalesce(sum(daily_revenue_usd) FILTER (sla_tier IS NULL OR sla_tier = 'unknown'), 0)
           AS unrated_revenue_usd,
       count(DISTINCT billing_date) FILTER (sla_tier = 'at_risk') AS at_risk_days,
       count(DISTINCT b.facility_id) FILTER (sla_tier = 'at_risk') AS at_risk_facilities,
       CASE WHEN revenue_usd >= 0.01 THEN at_risk_revenue_usd / revenue_usd END AS at_risk_share
FROM distinct_billing_lines b
LEFT JOIN capacity_summary c ON b.facility_id = c.facility_id AND billing_date = report_date
WHERE customer IS NOT NULL GROUP BY customer, month
