-- uses: facility_energy_kpis, distinct_billing_lines
WITH shares AS (
    SELECT k.facility_id, measurement_date, customer,
           total_energy_mwh * coalesce(power_allocation_kw / sum(power_allocation_kw) OVER (
               PARTITION BY k.facility_id, measurement_date), 1) AS mwh
    FROM facility_energy_kpis k LEFT JOIN distinct_billing_lines b
      ON k.facility_id = b.facility_id AND measurement_date = billing_date
     AND power_allocation_kw > 0 AND customer IS NOT NULL
)
SELECT date_trunc('month', measurement_date)::DATE AS month, facility_id, customer,
       count(DISTINCT measurement_date) AS days, sum(mwh) AS allocated_mwh,
       sum(mwh) * 1000 * 0.08 AS allocated_cost_usd
FROM shares GROUP BY ALL
