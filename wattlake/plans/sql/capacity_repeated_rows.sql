-- All columns but row_hash.
-- uses: exported_capacity_lines
WITH copies AS (
    SELECT * EXCLUDE (line_id, export_date), min(line_id) AS first_line_id, count(*) AS copies,
           count(DISTINCT export_date) AS export_days, min(export_date) AS first_export_date,
           max(export_date) AS last_export_date
    FROM exported_capacity_lines GROUP BY ALL
)
SELECT first_line_id, facility_id, report_timestamp, copies, export_days, first_export_date,
       last_export_date
FROM copies WHERE copies > 1
