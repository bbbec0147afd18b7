-- uses: facility_energy_kpis
WITH early_winners AS (
    SELECT * FROM typed_readings
    WHERE (bronze_ingestion_timestamp >= TIMESTAMP '2025-03-13') IS NOT TRUE
    QUALIFY place = min(place) OVER (PARTITION BY measurement_timestamp, facility_id, source_region)
), first_build AS (
    SELECT facility_id, measurement_date, sum(energy_demand_mwh) AS previous_total_mwh,
           count(*) AS previous_data_points
    FROM early_winners JOIN facilities USING (facility_id)
    WHERE measurement_date IS NOT NULL AND energy_demand_mwh >= 0 GROUP BY ALL
)
SELECT facility_id, measurement_date,
       CASE WHEN previous_data_points IS NULL THEN 'inserted'
            WHEN data_points IS NULL THEN 'deleted'
            WHEN data_points <> previous_data_points
                 OR abs(total_energy_mwh - previous_total_mwh) > 0.001 THEN 'restated'
            ELSE 'unchanged' END AS change_type,
       previous_total_mwh, previous_data_points, total_energy_mwh, peak_demand_mwh, data_points
FROM first_build FULL JOIN facility_energy_kpis USING (facility_id, measurement_date)
