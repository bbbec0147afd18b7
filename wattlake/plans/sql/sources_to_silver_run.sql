-- uses: energy_bronze_ingest, exported_capacity_lines
WITH energy_winners AS (
    SELECT * FROM energy_bronze_ingest
    QUALIFY row_number() OVER (PARTITION BY parse_wall_clock(eia_period), facility_id, eia_region
                               ORDER BY _ingestion_timestamp DESC, response_id, record_index) = 1
), capacity_winners AS (
    SELECT * FROM exported_capacity_lines
    QUALIFY row_number() OVER (
        PARTITION BY facility_id, parse_wall_clock(report_timestamp), rack_type
        ORDER BY export_date DESC, line_id) = 1
), profiles (layer, table_name, row_count, facility_count) AS (
    SELECT 'bronze', 'energy', count(*), count(DISTINCT facility_id) FROM energy_bronze_ingest
    UNION ALL
    SELECT 'bronze', 'capacity', count(*), count(DISTINCT facility_id) FROM exported_capacity_lines
    UNION ALL
    SELECT 'bronze', 'billing', count(*), count(DISTINCT nullif(facility_id, ''))
    FROM billing_records
    UNION ALL
    SELECT 'silver', 'energy', count(*), count(DISTINCT facility_id)
    FROM energy_winners JOIN facilities USING (facility_id) WHERE parse_number(eia_value) >= 0
    UNION ALL
    SELECT 'silver', 'capacity', count(*), count(DISTINCT facility_id) FROM capacity_winners
    WHERE facility_id IS NOT NULL AND parse_wall_clock(report_timestamp) IS NOT NULL
      AND parse_number(server_utilization_pct) IS NOT NULL
)
SELECT p.*, round_even(p.row_count / nullif(b.row_count, 0) * 100 * 10, 0) / 10 AS retention_pct
FROM profiles p
LEFT JOIN profiles b ON p.layer = 'silver' AND b.layer = 'bronze' AND p.table_name = b.table_name
