WITH feeds (dataset, facility_id) AS (
    SELECT 'energy', facility_id FROM energy_readings
    UNION ALL SELECT 'capacity', facility_id FROM capacity_reports
    UNION ALL SELECT 'billing', facility_id FROM billing_records
)
SELECT dataset, facility_id, count(*) AS row_count
FROM feeds ANTI JOIN facilities USING (facility_id) GROUP BY ALL
