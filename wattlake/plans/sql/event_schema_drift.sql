-- uses: queue_drain_stream
WITH messages AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS source_events
    FROM (SELECT DISTINCT message_id, enqueued_at, source, record_json FROM queue_drain_stream)
), fields AS (
    SELECT source, source_events, enqueued_at, unnest(json_keys(record_json)) AS field_name,
           unnest(json_type(record_json, '$.*')) AS kind
    FROM messages
)
SELECT source, field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS events, count(*) / any_value(source_events) AS share,
       min(enqueued_at) AS first_seen, max(enqueued_at) AS last_seen,
       field_name IN ('source', 'event_type', 'ingested_at', 'subject', 'status', 'created_at',
                      'updated_at', 'ticket_id', 'priority', 'requester_email', 'agent_email',
                      'group_name', 'raw_payload', 'company_id', 'project_id', 'rfi_id',
                      'created_by') AS is_declared
FROM fields GROUP BY 1, 2, 3
