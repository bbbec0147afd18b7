-- All columns but details.
-- uses: typed_readings
WITH checks (check_name, records_failed) AS (
    SELECT 'no_null_critical_columns',
           3 * count(*) - count(eia_period) - count(facility_id) - count(eia_value)
    FROM energy_readings
    UNION ALL
    SELECT 'value_range_eia_value', count(*) FROM typed_readings
    WHERE energy_demand_mwh NOT BETWEEN 0 AND 100000
    UNION ALL
    SELECT 'no_duplicate_records', count(*) FROM (
        SELECT 1 FROM energy_readings
        QUALIFY count(*) OVER (PARTITION BY eia_period, facility_id, eia_region) > 1)
    UNION ALL
    SELECT 'valid_facility_ids', count(*)
    FROM energy_readings ANTI JOIN grid_regions USING (facility_id)
    UNION ALL
    SELECT 'timestamp_freshness', count(*) FROM typed_readings
    WHERE bronze_ingestion_timestamp < TIMESTAMP '2025-03-19 23:45:00' - INTERVAL 25 HOUR
)
SELECT check_name, records_failed = 0 AS passed, records_failed,
       'energy_bronze_validation' AS suite_name, '2025-03-19T23:45:00' AS run_timestamp,
       count(*) OVER () AS total_checks,
       count(*) FILTER (records_failed = 0) OVER () AS passed_checks,
       count(*) FILTER (records_failed > 0) OVER () AS failed_checks,
       bool_and(records_failed = 0) OVER () AS overall_passed
FROM checks
