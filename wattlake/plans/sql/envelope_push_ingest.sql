-- All columns but record_json.
-- uses: pushed_envelopes
SELECT push_id, envelope_index,
       first(source) OVER (PARTITION BY push_id ORDER BY envelope_index) AS push_source, source,
       data ->> 'event_type' AS event_type, data ->> 'ingested_at' AS ingested_at,
       data ->> 'subject' AS subject, data ->> 'status' AS status,
       data ->> 'created_at' AS created_at, data ->> 'updated_at' AS updated_at,
       data ->> 'ticket_id' AS ticket_id, data ->> 'priority' AS priority,
       data ->> 'requester_email' AS requester_email, data ->> 'agent_email' AS agent_email,
       data ->> 'group_name' AS group_name, data ->> 'raw_payload' AS raw_payload,
       data ->> 'company_id' AS company_id, data ->> 'project_id' AS project_id,
       data ->> 'rfi_id' AS rfi_id, data ->> 'created_by' AS created_by
FROM pushed_envelopes WHERE reason IS NULL
