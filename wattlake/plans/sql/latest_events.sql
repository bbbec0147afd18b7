-- uses: daily_event_batches
WITH newest AS (
    SELECT * FROM daily_event_batches QUALIFY batch_id = max(batch_id) OVER (PARTITION BY source)
)
SELECT source,
       row_number() OVER (PARTITION BY source ORDER BY enqueued_at, message_id)::INT
           AS row_position,
       batch_id, least(count(*) OVER (PARTITION BY source), 50) AS record_count,
       message_id, enqueued_at, event_type, subject, status, record_json
FROM newest QUALIFY row_position <= 50
