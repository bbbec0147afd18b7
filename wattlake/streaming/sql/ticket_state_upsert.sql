-- uses: ticket_versions
SELECT ticket_id, delivery_id, subject, status, priority, requester_email, agent_email, group_name,
       updated_at, min(updated_at) OVER ticket AS first_updated_at,
       count(*) OVER ticket AS deliveries
FROM ticket_versions WINDOW ticket AS (PARTITION BY ticket_id) QUALIFY recency = 1
