-- uses: typed_reports
SELECT r.* EXCLUDE (place),
       round_even(active_servers / nullif(active_servers + failed_servers + maintenance_servers, 0)
                  * 100 * 100, 0) / 100 AS availability_pct,
       server_utilization_pct > 80 AS is_high_utilization,
       coalesce(cooling_temp_celsius > 25, false) AS is_cooling_alert,
       coalesce(cooling_efficiency_pue < 1.5, false) AS is_pue_efficient,
       facility_metro, facility_region,
       '2025-03-19T23:45:00' AS _silver_promotion_timestamp, 'silver' AS _silver_layer
FROM typed_reports r LEFT JOIN facilities f ON r.facility_id = f.facility_id
WHERE place = 1 AND r.facility_id IS NOT NULL AND report_timestamp IS NOT NULL
  AND server_utilization_pct IS NOT NULL
