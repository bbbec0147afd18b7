-- uses: facility_energy_kpis
WITH nodes AS (
    SELECT date_trunc('month', measurement_date)::DATE AS month,
           facility_region, facility_metro, facility_id,
           [name FOR name IN [facility_region, facility_metro, facility_id] IF name IS NOT NULL]
               AS path,
           sum(total_energy_mwh) AS total, count(DISTINCT facility_id) AS facility_count,
           count(DISTINCT measurement_date) AS days
    FROM facility_energy_kpis
    GROUP BY month, ROLLUP (facility_region, facility_metro, facility_id)
)
SELECT n.month, ['company', 'region', 'metro', 'facility'][len(n.path) + 1] AS level,
       n.facility_region, n.facility_metro, n.facility_id, n.total AS total_energy_mwh,
       n.total * 1000 * 0.08 AS estimated_cost_usd, n.facility_count, n.days,
       CASE WHEN len(n.path) > 0 THEN n.total / nullif(parent.total, 0) END AS share_of_parent,
       (n.total / n.days / nullif(earlier.total / earlier.days, 0) - 1) * 100 AS daily_change_pct
FROM nodes n
LEFT JOIN nodes parent ON parent.month = n.month AND parent.path = array_pop_back(n.path)
LEFT JOIN nodes earlier ON earlier.month = n.month - INTERVAL 1 MONTH AND earlier.path = n.path
