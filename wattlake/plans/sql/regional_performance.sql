-- uses: facility_energy_kpis
SELECT facility_region, measurement_date,
       sum(total_energy_mwh) AS total_regional_energy_mwh,
       avg(avg_hourly_demand_mwh) AS avg_facility_demand_mwh,
       max(peak_demand_mwh) AS peak_facility_demand_mwh,
       count(DISTINCT facility_id) AS facility_count,
       avg(peak_to_avg_ratio) AS avg_peak_to_avg_ratio,
       avg(data_completeness_pct) AS avg_data_completeness_pct,
       round_even(total_regional_energy_mwh * 1000 * 0.08 * 100, 0) / 100
           AS estimated_daily_cost_usd,
       round_even(estimated_daily_cost_usd / facility_count * 100, 0) / 100
           AS cost_per_facility_usd,
       'gold' AS _gold_layer, 'regional_performance' AS _gold_table,
       '2025-03-19T23:45:00' AS _gold_build_timestamp
FROM facility_energy_kpis GROUP BY facility_region, measurement_date
