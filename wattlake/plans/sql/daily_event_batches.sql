-- uses: queue_drain_stream
SELECT *, strftime(utc_clock(enqueued_at), 'batch_%Y%m%d_000000') AS batch_id
FROM queue_drain_stream
