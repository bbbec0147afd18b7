-- uses: judged_deliveries, polled_records, pushed_envelopes
WITH bodies (channel, item_id, arrived_at, shape, shapes_taken) AS (
    SELECT 'poll', response_id::TEXT, fetched_at, json_type(valid_json(body)), ['ARRAY']
    FROM rfi_responses
    UNION ALL
    SELECT 'push', push_id::TEXT, received_at, json_type(valid_json(body)), ['ARRAY', 'OBJECT']
    FROM envelope_pushes
    UNION ALL
    SELECT DISTINCT 'queue', message_id, enqueued_at, json_type(valid_json(body)), ['OBJECT']
    FROM queue_messages
), judged AS (
    SELECT channel, item_id, -1 AS element_index, arrived_at,
           CASE WHEN shape IS NULL THEN 'invalid_json'
                WHEN NOT list_contains(shapes_taken, shape) THEN 'wrong_shape' END AS reason
    FROM bodies
    UNION ALL
    SELECT 'webhook', delivery_id::TEXT, -1, received_at, reason FROM judged_deliveries
    UNION ALL
    SELECT 'push', push_id::TEXT, envelope_index, received_at, reason FROM pushed_envelopes
    UNION ALL
    SELECT 'poll', response_id::TEXT, record_index, fetched_at, 'wrong_shape' FROM polled_records
    WHERE json_type(record) IS DISTINCT FROM 'OBJECT'
)
SELECT * FROM judged WHERE reason IS NOT NULL
