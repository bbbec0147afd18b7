-- uses: ticket_versions, envelope_push_ingest
WITH sightings (ticket_id, instant, by_webhook) AS (
    SELECT ticket_id, updated_at, true FROM ticket_versions
    UNION ALL
    SELECT ticket_id, parse_instant(updated_at), false FROM envelope_push_ingest
    WHERE source = 'freshdesk' AND ticket_id NOT IN ('', '0')
), changes AS (
    SELECT ticket_id, instant, bool_or(by_webhook) AS webhook, bool_or(NOT by_webhook) AS push
    FROM sightings WHERE instant IS NOT NULL GROUP BY ALL
)
SELECT ticket_id, count(*) FILTER (NOT push) AS webhook_only_changes,
       count(*) FILTER (NOT webhook) AS push_only_changes,
       count(*) FILTER (webhook AND push) AS shared_changes,
       max(instant) FILTER (webhook) AS webhook_updated_at,
       max(instant) FILTER (push) AS push_updated_at,
       CASE WHEN push_updated_at IS NULL THEN 'webhook_only'
            WHEN webhook_updated_at IS NULL THEN 'push_only'
            WHEN webhook_updated_at > push_updated_at THEN 'webhook_ahead'
            WHEN webhook_updated_at < push_updated_at THEN 'push_ahead' ELSE 'level' END
           AS sync_state
FROM changes GROUP BY ticket_id
