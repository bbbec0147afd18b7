-- uses: capacity_silver
SELECT facility_id, facility_metro, report_timestamp::DATE AS report_date,
       avg(server_utilization_pct) AS avg_server_utilization_pct,
       max(server_utilization_pct) AS max_server_utilization_pct,
       avg(cooling_temp_celsius) AS avg_cooling_temp_celsius,
       max(cooling_temp_celsius) AS max_cooling_temp_celsius,
       avg(cooling_efficiency_pue) AS avg_pue,
       avg(network_throughput_gbps) AS avg_network_throughput_gbps,
       max(network_throughput_gbps) AS peak_network_throughput_gbps,
       avg(availability_pct) AS avg_availability_pct,
       count(*) FILTER (is_high_utilization) AS high_utilization_hours,
       count(*) FILTER (is_cooling_alert) AS cooling_alert_hours,
       count(*) FILTER (is_pue_efficient) AS pue_efficient_hours,
       max(active_servers) AS total_active_servers,
       max(failed_servers) AS total_failed_servers,
       CASE WHEN count(availability_pct) = 0 THEN 'unknown'
            WHEN sum(availability_pct::DECIMAL(18, 2)) >= 99.9 * count(availability_pct)
                THEN 'platinum'
            WHEN sum(availability_pct::DECIMAL(18, 2)) >= 99.0 * count(availability_pct) THEN 'gold'
            ELSE 'at_risk' END AS sla_tier,
       'gold' AS _gold_layer, 'capacity_summary' AS _gold_table,
       '2025-03-19T23:45:00' AS _gold_build_timestamp
FROM capacity_silver WHERE facility_id IN (SELECT facility_id FROM facilities)
GROUP BY facility_id, facility_metro, report_date
