-- uses: sensor_readings
WITH sensor_hours AS (
    SELECT facility_id, sensor_id, date_trunc('hour', utc_clock(measured_at)) AS hour_start,
           count(*) AS n, avg(power_kw) AS mean_kw, max(power_kw) AS max_kw
    FROM sensor_readings GROUP BY ALL
)
SELECT facility_id, hour_start, count(*) AS sensors, sum(n)::BIGINT AS measurements,
       sum(mean_kw) AS avg_power_kw, max(max_kw) AS peak_sensor_kw, facility_metro, facility_region
FROM sensor_hours JOIN facilities USING (facility_id) GROUP BY ALL
