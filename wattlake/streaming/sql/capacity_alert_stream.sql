-- uses: typed_reports
WITH lines AS (
    SELECT *, date_trunc('hour', report_timestamp) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM typed_reports JOIN facilities USING (facility_id) WHERE report_timestamp IS NOT NULL
)
SELECT facility_id, window_start, window_start + INTERVAL 3 HOUR AS window_end, count(*) AS reports,
       count(*) FILTER (cooling_temp_celsius > 25) AS hot_reports,
       count(*) FILTER (server_utilization_pct > 80) AS busy_reports,
       max(cooling_temp_celsius) AS max_temp_celsius,
       CASE WHEN least(hot_reports, busy_reports) > reports / 2 THEN 'both'
            WHEN hot_reports > reports / 2 THEN 'cooling'
            WHEN busy_reports > reports / 2 THEN 'utilization' END AS alert
FROM lines GROUP BY facility_id, window_start HAVING reports >= 3 AND alert IS NOT NULL
