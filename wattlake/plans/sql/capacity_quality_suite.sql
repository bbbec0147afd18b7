WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY export_date, facility_id, report_timestamp, rack_type)
                  AS copies
    FROM capacity_reports LEFT JOIN facilities USING (facility_id)
), exports AS (
    SELECT export_date, count(*) AS lines,
           3 * count(*) - count(facility_id) - count(report_timestamp)
               - count(server_utilization_pct) AS no_null_critical_columns,
           count(*) FILTER (parse_number(server_utilization_pct) NOT BETWEEN 0 AND 100)
               AS value_range_server_utilization_pct,
           count(*) FILTER (copies > 1) AS no_duplicate_records,
           count(*) FILTER (facility_region IS NULL) AS valid_facility_ids,
           count(*) FILTER (parse_wall_clock(report_timestamp)
                            < export_date + INTERVAL 1 DAY - INTERVAL 25 HOUR)
               AS timestamp_freshness
    FROM lines GROUP BY export_date
)
SELECT export_date, check_name, records_failed, records_failed = 0 AS passed, lines,
       max(records_failed) OVER (PARTITION BY export_date) = 0 AS overall_passed
FROM exports UNPIVOT (records_failed FOR check_name IN (
    no_null_critical_columns, value_range_server_utilization_pct, no_duplicate_records,
    valid_facility_ids, timestamp_freshness))
