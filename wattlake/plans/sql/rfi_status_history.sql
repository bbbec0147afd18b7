-- uses: rfi_poll_stream, queue_drain_stream
WITH rfi_events AS (
    SELECT project_id, rfi_id, status, updated_at FROM rfi_poll_stream
    UNION ALL
    SELECT project_id, rfi_id, status, updated_at FROM queue_drain_stream WHERE source = 'procore'
), instants AS (
    SELECT project_id, rfi_id, parse_instant(updated_at) AS valid_from, min(fold(status)) AS state
    FROM rfi_events WHERE project_id <> '' AND rfi_id <> '' GROUP BY ALL
), changes AS (
    SELECT * FROM instants WHERE valid_from IS NOT NULL AND state IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY project_id, rfi_id
                                                    ORDER BY valid_from)
)
SELECT project_id, rfi_id, (row_number() OVER history)::INT AS period_number, state AS status,
       valid_from, lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW history AS (PARTITION BY project_id, rfi_id ORDER BY valid_from)
