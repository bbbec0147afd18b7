-- uses: ticket_versions
WITH lives AS (
    SELECT ticket_id, min(updated_at) FILTER (state IN ('resolved', 'closed')) AS done_at,
           (epoch_us(done_at) - epoch_us(min(created_at))) / 3.6e9 AS elapsed,
           CASE WHEN elapsed >= 0 THEN elapsed END AS hours,
           max(updated_at) FILTER (state IN ('open', 'pending')) > done_at AS is_reopened
    FROM ticket_versions GROUP BY ticket_id
)
SELECT group_name, priority, count(*) AS tickets, count(hours) AS timed_tickets,
       count(*) FILTER (is_reopened) AS reopened_tickets, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM lives JOIN ticket_versions USING (ticket_id) WHERE recency = 1 GROUP BY group_name, priority
