-- uses: ticket_versions
WITH days AS (
    SELECT day::DATE AS backlog_date, day + INTERVAL 1 DAY AS day_end
    FROM generate_series(TIMESTAMP '2025-02-13', TIMESTAMP '2025-03-19', INTERVAL 1 DAY) d (day)
), states AS (
    SELECT * FROM days JOIN ticket_versions ON utc_clock(updated_at) < day_end
    QUALIFY recency = min(recency) OVER (PARTITION BY backlog_date, ticket_id)
)
SELECT backlog_date, group_name, count(*) AS backlog,
       count(*) FILTER (state = 'pending') AS pending,
       count(*) FILTER (coalesce(agent_email, '') = '') AS unassigned,
       count(*) FILTER (utc_clock(updated_at) < day_end - INTERVAL 168 HOUR) AS stale
FROM states WHERE state IN ('open', 'pending') GROUP BY backlog_date, group_name
