-- The events of all four channels.
-- uses: webhook_intake_stream, rfi_poll_stream, queue_drain_stream, envelope_push_ingest
SELECT 'webhook' AS channel, source, received_at AS arrived_at, updated_at, ticket_id,
       NULL AS project_id, NULL AS rfi_id
FROM webhook_intake_stream JOIN webhook_deliveries USING (delivery_id)
UNION ALL
SELECT 'poll', source, fetched_at, updated_at, NULL, p.project_id, rfi_id
FROM rfi_poll_stream p JOIN rfi_responses USING (response_id)
UNION ALL
SELECT 'queue', source, enqueued_at, updated_at, ticket_id, project_id, rfi_id
FROM queue_drain_stream
UNION ALL
SELECT 'push', source, received_at, updated_at, ticket_id, project_id, rfi_id
FROM envelope_push_ingest JOIN envelope_pushes USING (push_id)
