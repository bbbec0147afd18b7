-- uses: capacity_silver
WITH alerts AS (
    SELECT *, date_trunc('hour', report_timestamp) AS hour_start,
           hour_start - to_hours(dense_rank() OVER (PARTITION BY facility_id ORDER BY hour_start))
               AS episode
    FROM capacity_silver WHERE is_cooling_alert AND facility_region IS NOT NULL
)
SELECT facility_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(DISTINCT hour_start) AS alert_hours, count(*) AS alert_reports,
       max(cooling_temp_celsius) AS max_temp_celsius,
       avg(server_utilization_pct) AS avg_utilization_pct
FROM alerts GROUP BY facility_id, episode
