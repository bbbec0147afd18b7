-- uses: landed_events
SELECT channel, source, utc_clock(arrived_at)::DATE AS arrival_date, count(*) AS records,
       count(DISTINCT ticket_id) FILTER (ticket_id <> '') AS tickets,
       count(DISTINCT [project_id, rfi_id]) FILTER (project_id <> '' AND rfi_id <> '') AS rfis
FROM landed_events GROUP BY ALL
