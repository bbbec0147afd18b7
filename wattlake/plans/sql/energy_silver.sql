-- uses: typed_readings
WITH with_mean AS (
    SELECT *, avg(energy_demand_mwh) OVER (PARTITION BY facility_id, measurement_date) AS mean
    FROM typed_readings
)
SELECT r.* EXCLUDE (place, mean),
       year(measurement_date)::INT AS measurement_year,
       month(measurement_date)::INT AS measurement_month,
       day(measurement_date)::INT AS measurement_day,
       hour(measurement_timestamp)::INT AS measurement_hour,
       dayname(measurement_date) AS day_of_week,
       isodow(measurement_date) >= 6 AS is_weekend,
       measurement_hour BETWEEN 9 AND 18 AS is_peak_hour,
       facility_metro, facility_region,
       CASE WHEN energy_demand_mwh < 5000 THEN 'low'
            WHEN energy_demand_mwh > 15000 THEN 'high' ELSE 'medium' END AS demand_tier,
       round_even((energy_demand_mwh - mean) / nullif(mean, 0) * 100 * 100, 0) / 100
           AS demand_vs_daily_avg,
       '2025-03-19T23:45:00' AS _silver_promotion_timestamp,
       'silver' AS _silver_layer, '1.0' AS _silver_version,
       (SELECT count(*) FROM typed_readings) AS _records_in, count(*) OVER () AS _records_out
FROM with_mean r JOIN facilities f ON r.facility_id = f.facility_id
WHERE place = 1 AND measurement_timestamp IS NOT NULL AND energy_demand_mwh >= 0
