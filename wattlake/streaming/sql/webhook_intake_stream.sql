-- uses: judged_deliveries
WITH tickets AS (
    SELECT *, [
        CASE WHEN json_exists(ticket, path) THEN json_extract_string(ticket, path) ELSE '' END
        FOR path IN ['$.ticket_id', '$.ticket_subject', '$.ticket_status', '$.ticket_priority',
                     '$.requester.email', '$.agent.email', '$.group.name', '$.ticket_created_at',
                     '$.ticket_updated_at']] AS field
    FROM judged_deliveries WHERE reason IS NULL
)
SELECT delivery_id, 'freshdesk' AS source,
       CASE WHEN coalesce(field[1], '') = '' THEN 'ticket_created'
            WHEN json_type(ticket, '$.ticket_id') <> 'VARCHAR'
                 AND (field[1] IN ('false', '[]', '{}') OR TRY_CAST(field[1] AS DOUBLE) = 0)
                THEN 'ticket_created'
            ELSE 'ticket_updated' END AS event_type,
       strftime(utc_clock(received_at), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ingested_at,
       coalesce(field[1], '') AS ticket_id, field[2] AS subject, field[3] AS status,
       field[4] AS priority, field[5] AS requester_email, field[6] AS agent_email,
       field[7] AS group_name, field[8] AS created_at, field[9] AS updated_at, text AS raw_payload
FROM tickets
