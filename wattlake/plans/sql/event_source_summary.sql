-- uses: daily_event_batches
SELECT source, count(*) AS total_records, count(DISTINCT batch_id) AS batch_files,
       max(batch_id) AS latest_batch
FROM daily_event_batches GROUP BY source
