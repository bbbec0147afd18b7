WITH pulls AS (
    SELECT DISTINCT eia_region, parse_wall_clock(_ingestion_timestamp) AS last_pull
    FROM energy_readings
    WHERE eia_region IS NOT NULL AND last_pull <= TIMESTAMP '2025-03-19 23:45:00'
)
SELECT *, lead(last_pull) OVER (PARTITION BY eia_region ORDER BY last_pull) AS resumed_at,
       date_diff('microsecond', last_pull, coalesce(resumed_at, TIMESTAMP '2025-03-19 23:45:00'))
           / 3.6e9 AS silent_hours
FROM pulls QUALIFY silent_hours > 25
