-- uses: energy_silver
WITH facility_hours AS (
    SELECT facility_region, date_trunc('hour', measurement_timestamp) AS hour_start, facility_id,
           sum(energy_demand_mwh) AS mwh
    FROM energy_silver GROUP BY ALL
), region_hours AS (
    SELECT facility_region, hour_start, sum(mwh) AS regional_demand_mwh, count(*) AS facility_count,
           first(facility_id ORDER BY mwh DESC, facility_id) AS top_facility_id,
           max(mwh) / nullif(sum(mwh), 0) AS top_facility_share
    FROM facility_hours GROUP BY facility_region, hour_start
)
SELECT facility_region, date_trunc('month', hour_start)::DATE AS month,
       row_number() OVER (PARTITION BY facility_region, month
                          ORDER BY regional_demand_mwh DESC, hour_start)::INT AS peak_rank,
       * EXCLUDE (facility_region)
FROM region_hours QUALIFY peak_rank <= 5
