-- uses: typed_readings, facility_energy_kpis
WITH winners AS (
    SELECT * FROM typed_readings
    JOIN (SELECT DISTINCT measurement_timestamp::DATE AS date FROM typed_readings)
        ON bronze_ingestion_timestamp::DATE <= date
    QUALIFY row_number() OVER (PARTITION BY date, measurement_timestamp, facility_id, source_region
                               ORDER BY bronze_ingestion_timestamp DESC, reading_id) = 1
), snapshots AS (
    SELECT facility_id, date, measurement_timestamp::DATE AS day,
           sum(energy_demand_mwh) AS total_energy_mwh, max(energy_demand_mwh) AS peak_demand_mwh,
           count(*) AS data_points
    FROM winners SEMI JOIN facilities USING (facility_id)
    WHERE energy_demand_mwh >= 0 AND measurement_timestamp IS NOT NULL GROUP BY ALL
), features AS (
    SELECT * EXCLUDE (day), lag(total_energy_mwh) OVER days AS energy_demand_lag_1d,
           lag(total_energy_mwh, 7) OVER days AS energy_demand_lag_7d,
           avg(total_energy_mwh) OVER (days ROWS 6 PRECEDING) AS demand_rolling_7d_avg
    FROM snapshots WINDOW days AS (PARTITION BY facility_id, date ORDER BY day)
    QUALIFY day = date
)
SELECT *,
       (SELECT total_energy_mwh FROM facility_energy_kpis k
        WHERE k.facility_id = f.facility_id AND measurement_date = date) AS final_total_mwh,
       (SELECT arg_min(total_energy_mwh, measurement_date) FROM facility_energy_kpis k
        WHERE k.facility_id = f.facility_id AND measurement_date > date)
           AS target_next_day_demand_mwh
FROM features f
