-- uses: typed_readings
WITH winners AS (
    SELECT *, avg(energy_demand_mwh) OVER (PARTITION BY facility_id, measurement_date) AS mean,
           count(*) OVER () AS _records_in
    FROM typed_readings WHERE _is_valid
    QUALIFY place = min(place) OVER (PARTITION BY measurement_timestamp, facility_id, source_region)
)
SELECT measurement_timestamp, facility_id, source_region, reading_id, energy_demand_mwh,
       CASE WHEN energy_demand_mwh < 5000 THEN 'low'
            WHEN energy_demand_mwh > 15000 THEN 'high' ELSE 'medium' END AS demand_tier,
       round_even((energy_demand_mwh - mean) / nullif(mean, 0) * 100 * 100, 0) / 100
           AS demand_vs_daily_avg,
       bronze_batch_id, _records_in, count(*) OVER () AS _records_out
FROM winners JOIN facilities USING (facility_id)
WHERE measurement_timestamp IS NOT NULL AND energy_demand_mwh >= 0
