-- uses: webhook_intake_stream
SELECT fold(requester_email) AS requester, received_at, ticket_id, fold(priority) AS urgency
FROM webhook_intake_stream JOIN webhook_deliveries USING (delivery_id) WHERE requester IS NOT NULL
