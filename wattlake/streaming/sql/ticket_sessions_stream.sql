-- uses: requester_events
WITH gaps AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY requester ORDER BY received_at)
                            + INTERVAL 30 MINUTE AS starts_session
    FROM requester_events
), sessions AS (
    SELECT *, count(*) FILTER (starts_session) OVER (PARTITION BY requester ORDER BY received_at)
                  AS session
    FROM gaps
)
SELECT requester, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS events, count(DISTINCT ticket_id) FILTER (ticket_id NOT IN ('', '0')) AS tickets,
       count(*) FILTER (urgency = 'urgent') AS urgent_events
FROM sessions GROUP BY requester, session
