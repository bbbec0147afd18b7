-- Capacity lines as they come back from CSV: empty text and non-finite doubles are null.
SELECT * REPLACE (nullif(facility_id, '') AS facility_id,
                  nullif(report_timestamp, '') AS report_timestamp,
                  nullif(server_utilization_pct, '') AS server_utilization_pct,
                  nullif(rack_type, '') AS rack_type,
                  finite(cooling_temp_celsius) AS cooling_temp_celsius,
                  nullif(cooling_efficiency_pue, '') AS cooling_efficiency_pue,
                  nullif(network_throughput_gbps, '') AS network_throughput_gbps,
                  finite(network_utilization_pct) AS network_utilization_pct,
                  nullif(report_source, '') AS report_source)
FROM capacity_reports
