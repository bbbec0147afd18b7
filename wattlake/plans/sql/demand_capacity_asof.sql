-- uses: energy_silver, capacity_silver
SELECT e.facility_id, source_region, measurement_timestamp, energy_demand_mwh, line_id,
       report_timestamp, server_utilization_pct, cooling_temp_celsius, cooling_efficiency_pue
FROM energy_silver e LEFT JOIN capacity_silver c
  ON e.facility_id = c.facility_id
 AND report_timestamp BETWEEN measurement_timestamp - INTERVAL 3 HOUR AND measurement_timestamp
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY report_timestamp DESC, line_id) = 1
