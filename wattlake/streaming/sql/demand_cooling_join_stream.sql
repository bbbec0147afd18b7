-- uses: typed_readings, typed_reports
WITH high_hours AS (
    SELECT facility_id, date_trunc('hour', measurement_timestamp) AS hour_start,
           count(*) AS high_readings, max(energy_demand_mwh) AS peak_demand_mwh
    FROM typed_readings JOIN facilities USING (facility_id)
    WHERE energy_demand_mwh > 15000 GROUP BY ALL
)
SELECT h.*, count(*) AS alert_lines, max(cooling_temp_celsius) AS max_temp_celsius,
       min(report_timestamp) AS first_alert_at
FROM high_hours h JOIN typed_reports r
  ON h.facility_id = r.facility_id AND report_timestamp >= hour_start
 AND report_timestamp < hour_start + INTERVAL 2 HOUR
WHERE cooling_temp_celsius > 25 GROUP BY ALL
