-- uses: distinct_billing_lines
WITH holdings AS (
    SELECT facility_id, billing_date, customer, sum(coalesce(rack_count, 0))::BIGINT AS racks
    FROM distinct_billing_lines WHERE facility_id IS NOT NULL AND customer IS NOT NULL GROUP BY ALL
), snapshots AS (
    SELECT facility_id, billing_date,
           lag(billing_date) OVER (PARTITION BY facility_id ORDER BY billing_date) AS previous_date
    FROM (SELECT DISTINCT facility_id, billing_date FROM holdings)
), earlier AS (
    SELECT s.facility_id, s.billing_date, customer, racks AS previous_racks
    FROM snapshots s JOIN holdings h
      ON s.facility_id = h.facility_id AND s.previous_date = h.billing_date
), compared AS (
    SELECT * FROM holdings FULL JOIN earlier USING (facility_id, billing_date, customer)
)
SELECT facility_id, billing_date, customer, previous_date, previous_racks, racks,
       CASE WHEN previous_racks IS NULL THEN 'new' WHEN racks IS NULL THEN 'lost'
            WHEN racks > previous_racks THEN 'expanded' ELSE 'reduced' END AS movement
FROM compared JOIN snapshots USING (facility_id, billing_date)
WHERE previous_date IS NOT NULL AND racks IS DISTINCT FROM previous_racks
