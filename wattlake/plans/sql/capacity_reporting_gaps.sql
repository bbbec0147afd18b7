-- uses: capacity_summary
WITH due AS (
    SELECT facility_id,
           unnest(range(min(report_date), DATE '2025-03-19', INTERVAL 1 DAY))::DATE AS report_date,
           max(report_date) FILTER (report_date <= DATE '2025-03-19') AS last_report
    FROM capacity_summary GROUP BY facility_id
), missed AS (
    SELECT *, report_date - (row_number() OVER (PARTITION BY facility_id ORDER BY report_date))::INT
                  AS gap
    FROM due ANTI JOIN capacity_summary USING (facility_id, report_date)
)
SELECT facility_id, min(report_date) AS gap_start, max(report_date) AS gap_end,
       count(*)::INT AS missing_days, gap_start > max(last_report) AS is_open
FROM missed GROUP BY facility_id, gap
UNION ALL
SELECT facility_id, since, DATE '2025-03-18', (DATE '2025-03-19' - since)::INT, true
FROM (SELECT *, least((SELECT min(report_date) FROM capacity_summary), DATE '2025-03-18') AS since
      FROM facilities)
ANTI JOIN (FROM capacity_summary WHERE report_date <= DATE '2025-03-19') USING (facility_id)
