-- uses: capacity_silver
WITH latest AS (
    SELECT facility_id, rack_type, facility_region, report_timestamp, total_rack_units,
           occupied_rack_units, total_rack_units - occupied_rack_units AS free_rack_units,
           free_rack_units < 0 AS is_overcommitted,
           max(server_utilization_pct) OVER (
               PARTITION BY facility_id, rack_type ORDER BY report_timestamp
               RANGE INTERVAL 168 HOUR PRECEDING) AS peak_utilization_7d_pct
    FROM capacity_silver
    WHERE facility_region IS NOT NULL AND rack_type IS NOT NULL
      AND occupied_rack_units IS NOT NULL AND total_rack_units > 0
    QUALIFY report_timestamp = max(report_timestamp) OVER (PARTITION BY facility_id, rack_type)
)
SELECT *, rank() OVER (PARTITION BY facility_region, rack_type ORDER BY free_rack_units DESC)::INT
              AS region_rank
FROM latest
