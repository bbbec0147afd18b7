-- uses: landed_events, polled_records
WITH polled AS (
    SELECT fetched_at, coalesce(record ->> '$.project_id', '') AS project,
           coalesce(record ->> '$.id', '') AS rfi, record ->> '$.updated_at' AS updated_at
    FROM polled_records JOIN rfi_projects USING (project_id)
), changes AS (
    SELECT channel, arrived_at, updated_at FROM landed_events WHERE channel <> 'poll'
    UNION ALL
    SELECT 'poll', min(fetched_at), min(updated_at) FROM polled
    WHERE parse_instant(updated_at) IS NOT NULL GROUP BY project, rfi, parse_instant(updated_at)
), lags AS (
    SELECT *, (epoch_us(arrived_at) - epoch_us(parse_instant(updated_at))) / 3.6e9 AS hours
    FROM changes
)
SELECT channel, utc_clock(arrived_at)::DATE AS arrival_date, count(*) AS events,
       count(hours) AS timed_events, count(*) FILTER (hours < 0) AS early_events,
       count(*) FILTER (hours > 1) AS late_events, avg(hours) AS mean_lag_hours,
       max(hours) AS max_lag_hours
FROM lags GROUP BY ALL
