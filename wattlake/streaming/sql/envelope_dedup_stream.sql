-- uses: pushed_envelopes
SELECT push_id, envelope_index, nullif(envelope ->> 'id', '') AS envelope_id, received_at, source,
       data ->> 'event_type' AS event_type, data ->> 'subject' AS subject,
       if(envelope_id IS NULL, 1, count(*) OVER (PARTITION BY envelope_id)) AS copies
FROM pushed_envelopes WHERE reason IS NULL
QUALIFY envelope_id IS NULL OR row_number() OVER (
    PARTITION BY envelope_id ORDER BY received_at, push_id, envelope_index) = 1
