-- uses: facility_energy_kpis, capacity_summary, metered_energy_daily, distinct_billing_lines
WITH feed_days AS (
    SELECT facility_id, measurement_date AS date, total_energy_mwh FROM facility_energy_kpis
    UNION ALL BY NAME
    SELECT facility_id, report_date AS date, avg_server_utilization_pct,
           avg_network_throughput_gbps, sla_tier
    FROM capacity_summary
    UNION ALL BY NAME
    SELECT facility_id, measurement_date AS date, energy_kwh, energy_cost_usd, coverage_pct,
           peak_power_kw
    FROM metered_energy_daily
    UNION ALL BY NAME
    SELECT facility_id, billing_date AS date, sum(daily_revenue_usd) AS revenue_usd,
           sum(power_allocation_kw) AS contracted_kw
    FROM distinct_billing_lines GROUP BY ALL
)
SELECT *, revenue_usd - energy_cost_usd AS revenue_after_energy_usd,
       contracted_kw - peak_power_kw AS unused_contracted_kw
FROM (
    SELECT facility_id, date, facility_region, count(*)::INT AS feeds,
           max(COLUMNS(feed_days.* EXCLUDE (facility_id, date)))
    FROM feed_days JOIN facilities USING (facility_id) GROUP BY ALL
)
