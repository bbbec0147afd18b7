-- uses: energy_silver
SELECT r.facility_id, r.source_region, r.measurement_timestamp, r.energy_demand_mwh,
       count(*) AS baseline_points, avg(b.energy_demand_mwh) AS baseline_mean_mwh,
       stddev_samp(b.energy_demand_mwh) AS baseline_std_mwh,
       (r.energy_demand_mwh - baseline_mean_mwh) / baseline_std_mwh AS z_score,
       CASE WHEN z_score > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM energy_silver r JOIN energy_silver b
  ON r.facility_id = b.facility_id AND r.source_region IS NOT DISTINCT FROM b.source_region
 AND r.measurement_hour = b.measurement_hour
 AND r.measurement_date - b.measurement_date BETWEEN 1 AND 14
GROUP BY r.facility_id, r.source_region, r.measurement_timestamp, r.energy_demand_mwh
HAVING baseline_points >= 7 AND count(DISTINCT b.energy_demand_mwh) > 1 AND abs(z_score) > 3
