-- uses: facility_energy_kpis
SELECT k.facility_id, k.measurement_date, b.bronze_batch_id, count(*) AS rows_offered,
       count(s.reading_id) AS rows_used, coalesce(sum(s.energy_demand_mwh), 0) AS energy_mwh,
       energy_mwh / nullif(any_value(total_energy_mwh), 0) AS energy_share
FROM facility_energy_kpis k
JOIN typed_readings b ON k.facility_id = b.facility_id AND k.measurement_date = b.measurement_date
LEFT JOIN energy_silver s ON b.reading_id = s.reading_id
GROUP BY k.facility_id, k.measurement_date, b.bronze_batch_id
