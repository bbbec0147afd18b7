-- Capacity lines with their Silver types, and each line's place among those of its key.
WITH typed AS (
    SELECT * REPLACE (parse_wall_clock(report_timestamp) AS report_timestamp,
                      parse_number(server_utilization_pct) AS server_utilization_pct,
                      finite(cooling_temp_celsius) AS cooling_temp_celsius,
                      parse_number(cooling_efficiency_pue) AS cooling_efficiency_pue,
                      parse_number(network_throughput_gbps) AS network_throughput_gbps,
                      finite(network_utilization_pct) AS network_utilization_pct)
    FROM capacity_reports
)
SELECT *, row_number() OVER (PARTITION BY facility_id, report_timestamp, rack_type
                             ORDER BY export_date DESC, line_id) AS place
FROM typed
