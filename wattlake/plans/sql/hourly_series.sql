-- Each series' observed hours, with the next observed hour and its demand.
-- uses: energy_silver
WITH hours AS (
    SELECT facility_id, source_region, date_trunc('hour', measurement_timestamp) AS hour_start,
           avg(energy_demand_mwh) AS mwh
    FROM energy_silver WHERE source_region IS NOT NULL GROUP BY ALL
)
SELECT *, lead(hour_start) OVER series AS next_hour, lead(mwh) OVER series AS next_mwh,
       coalesce(date_diff('hour', hour_start, next_hour), 1) AS step
FROM hours WINDOW series AS (PARTITION BY facility_id, source_region ORDER BY hour_start)
