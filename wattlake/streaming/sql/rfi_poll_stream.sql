-- uses: polled_records
WITH records AS (
    SELECT *, record ->> '$.updated_at' AS updated_at, [
        CASE WHEN json_exists(record, path) THEN json_extract_string(record, path) ELSE '' END
        FOR path IN ['$.subject', '$.status', '$.created_by.email', '$.created_at']] AS field
    FROM polled_records JOIN rfi_projects USING (project_id)
)
SELECT response_id, record_index, 'procore' AS source, 'rfi_updated' AS event_type,
       strftime(utc_clock(fetched_at), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ingested_at, company_id,
       coalesce(record ->> '$.project_id', '') AS project_id,
       coalesce(record ->> '$.id', '') AS rfi_id,
       field[1] AS subject, field[2] AS status, field[3] AS created_by, field[4] AS created_at,
       updated_at
FROM records WHERE parse_instant(updated_at) > fetched_at - INTERVAL 1 HOUR
