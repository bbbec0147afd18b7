-- uses: webhook_admission
SELECT to_timestamp(floor(epoch(received_at) / 900) * 900) AS window_start, count(*) AS deliveries,
       count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'invalid_signature') AS invalid_signature,
       count(*) FILTER (outcome = 'invalid_json') AS invalid_json,
       (deliveries - accepted) / deliveries AS reject_rate,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes
FROM webhook_admission JOIN webhook_deliveries USING (delivery_id) GROUP BY window_start
