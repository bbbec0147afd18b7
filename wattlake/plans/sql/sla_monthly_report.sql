-- uses: capacity_summary
WITH days AS (
    SELECT *, date_trunc('month', report_date)::DATE AS month,
           day(report_date) - row_number() OVER (PARTITION BY facility_id, month, sla_tier
                                                 ORDER BY report_date) AS run
    FROM capacity_summary
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY facility_id, month, sla_tier, run) AS run_days FROM days
)
SELECT facility_id, month, count(*) AS reported_days,
       count(*) FILTER (sla_tier = 'platinum') AS platinum_days,
       count(*) FILTER (sla_tier = 'gold') AS gold_days,
       count(*) FILTER (sla_tier = 'at_risk') AS at_risk_days,
       count(*) FILTER (sla_tier = 'unknown') AS unknown_days,
       avg(runs.avg_availability_pct) AS avg_availability_pct,
       min(runs.avg_availability_pct) AS worst_availability_pct,
       coalesce(max(run_days) FILTER (sla_tier = 'at_risk'), 0) AS longest_at_risk_run
FROM runs GROUP BY facility_id, month
