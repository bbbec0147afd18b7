-- All columns but _row_hash.
-- uses: billing_lines
SELECT * REPLACE (nullif(facility_id, '') AS facility_id, nullif(customer_id, '') AS customer_id,
                  nullif(customer_name, '') AS customer_name,
                  nullif(contract_type, '') AS contract_type,
                  nullif(invoice_status, '') AS invoice_status,
                  nullif(report_source, '') AS report_source),
       '2025-03-19T23:45:00' AS _ingestion_timestamp, 'CSV_FACILITY_EXPORT' AS _source_system,
       strftime(billing_date, 'billing_%Y%m%d.csv') AS _source_file,
       'csv_20250319_234500' AS _batch_id
FROM billing_lines
