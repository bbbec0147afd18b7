-- All columns but envelope_id and message.
-- uses: webhook_intake_stream
SELECT delivery_id, 'integration.freshdesk.ticket' AS event_type,
       'tickets/' || ticket_id AS subject, ingested_at AS event_time, '1.0' AS data_version
FROM webhook_intake_stream
