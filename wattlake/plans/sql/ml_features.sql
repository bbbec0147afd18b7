-- uses: facility_energy_kpis, capacity_summary
SELECT e.facility_id, measurement_date AS date, total_energy_mwh, avg_hourly_demand_mwh,
       peak_demand_mwh, peak_to_avg_ratio, demand_volatility, high_demand_hour_count,
       peak_hour_count, weekend_hour_count, avg_server_utilization_pct, avg_pue,
       avg_network_throughput_gbps, avg_availability_pct, high_utilization_hours,
       cooling_alert_hours,
       lag(total_energy_mwh, 1) OVER days AS energy_demand_lag_1d,
       lag(total_energy_mwh, 7) OVER days AS energy_demand_lag_7d,
       round_even(avg(total_energy_mwh) OVER (days ROWS 6 PRECEDING) * 100, 0) / 100
           AS demand_rolling_7d_avg,
       lead(total_energy_mwh) OVER days AS target_next_day_demand_mwh,
       'gold' AS _gold_layer, 'ml_features' AS _gold_table,
       '2025-03-19T23:45:00' AS _gold_build_timestamp
FROM facility_energy_kpis e
LEFT JOIN capacity_summary c ON e.facility_id = c.facility_id AND measurement_date = report_date
WINDOW days AS (PARTITION BY e.facility_id ORDER BY measurement_date)
