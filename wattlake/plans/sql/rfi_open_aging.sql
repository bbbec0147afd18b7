-- uses: rfi_status_history
WITH periods AS (
    SELECT *, is_current AND status = 'open' AS is_open,
           (epoch_us(coalesce(valid_to, TIMESTAMPTZ '2025-03-19 23:45:00+00'))
            - epoch_us(valid_from)) / 8.64e10 AS days,
           status = 'open' AND lead(status) OVER (PARTITION BY project_id, rfi_id
                                                  ORDER BY period_number) = 'closed' AS is_closure
    FROM rfi_status_history
)
SELECT project_id, count(DISTINCT rfi_id) AS rfis, count(*) FILTER (is_open) AS open_rfis,
       count(*) FILTER (is_open AND days < 7) AS open_under_7d,
       count(*) FILTER (is_open AND days >= 7 AND days < 21) AS open_7_to_21d,
       count(*) FILTER (is_open AND days >= 21) AS open_21d_plus,
       max(days) FILTER (is_open) AS oldest_open_days, count(*) FILTER (is_closure) AS closures,
       avg(days) FILTER (is_closure) AS mean_days_to_close
FROM periods GROUP BY project_id
