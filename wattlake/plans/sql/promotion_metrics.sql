-- uses: energy_silver, capacity_silver
WITH counts (dataset, records_in, readable, winners, records_out) AS (
    SELECT 'energy', count(*), count(energy_demand_mwh), count(*) FILTER (place = 1),
           (SELECT count(*) FROM energy_silver)
    FROM typed_readings
    UNION ALL
    SELECT 'capacity', count(*), count(server_utilization_pct), count(*) FILTER (place = 1),
           (SELECT count(*) FROM capacity_silver)
    FROM typed_reports
)
SELECT dataset, records_in, records_in - readable AS null_after_cast,
       records_in - winners AS duplicates_removed, winners - records_out AS invalid_dropped,
       records_out,
       round_even(records_out / nullif(records_in, 0) * 100 * 10, 0) / 10 AS retention_pct
FROM counts
