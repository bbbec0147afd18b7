-- uses: energy_silver
SELECT facility_id, facility_metro, facility_region, measurement_date,
       sum(energy_demand_mwh) AS total_energy_mwh,
       avg(energy_demand_mwh) AS avg_hourly_demand_mwh,
       max(energy_demand_mwh) AS peak_demand_mwh,
       min(energy_demand_mwh) AS min_demand_mwh,
       stddev_samp(energy_demand_mwh) AS demand_std_dev,
       count(*) FILTER (is_peak_hour) AS peak_hour_count,
       count(*) FILTER (is_weekend) AS weekend_hour_count,
       count(*) FILTER (demand_tier = 'high') AS high_demand_hour_count,
       count(*) AS data_points,
       round_even(peak_demand_mwh / nullif(avg_hourly_demand_mwh, 0) * 1000, 0) / 1000
           AS peak_to_avg_ratio,
       round_even(demand_std_dev / nullif(avg_hourly_demand_mwh, 0) * 1000, 0) / 1000
           AS demand_volatility,
       round_even(data_points / 24 * 100 * 10, 0) / 10 AS data_completeness_pct,
       'gold' AS _gold_layer, 'facility_energy_kpis' AS _gold_table,
       '2025-03-19T23:45:00' AS _gold_build_timestamp
FROM energy_silver GROUP BY facility_id, facility_metro, facility_region, measurement_date
