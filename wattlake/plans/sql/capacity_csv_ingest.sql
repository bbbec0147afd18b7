-- All columns but _row_hash.
-- uses: exported_capacity_lines
SELECT * EXCLUDE (line_id, export_date),
       '2025-03-19T23:45:00' AS _ingestion_timestamp, 'CSV_FACILITY_EXPORT' AS _source_system,
       strftime(export_date, 'server_capacity_%Y%m%d.csv') AS _source_file,
       'csv_20250319_234500' AS _batch_id
FROM exported_capacity_lines
