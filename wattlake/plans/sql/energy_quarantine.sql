SELECT *, CASE WHEN _is_valid THEN 'clean' ELSE 'quarantine' END AS destination,
       CASE WHEN _is_valid IS NOT TRUE THEN 'failed_bronze_quality_check' END AS _quarantine_reason,
       CASE WHEN _is_valid IS NOT TRUE THEN '2025-03-19T23:45:00' END AS _quarantine_timestamp
FROM energy_readings
