-- uses: ml_features
WITH cells AS (
    SELECT facility_id, feature, x, target_next_day_demand_mwh AS y, x + y IS NOT NULL AS is_pair
    FROM ml_features UNPIVOT INCLUDE NULLS (x FOR feature IN (
        total_energy_mwh, peak_demand_mwh, energy_demand_lag_1d, energy_demand_lag_7d,
        demand_rolling_7d_avg, avg_server_utilization_pct, avg_pue, avg_network_throughput_gbps))
)
SELECT facility_id, feature, count(*) - count(x) AS null_rows, count(*) FILTER (is_pair) AS pairs,
       CASE WHEN pairs >= 3 AND count(DISTINCT x) FILTER (is_pair) > 1
                 AND count(DISTINCT y) FILTER (is_pair) > 1 THEN corr(x, y) END AS correlation
FROM cells GROUP BY facility_id, feature
