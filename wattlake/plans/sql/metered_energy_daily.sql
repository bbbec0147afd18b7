-- uses: sensor_readings
WITH spans AS (
    SELECT facility_id, sensor_id, power_kw, utc_clock(measured_at) AS begins,
           least(lead(begins) OVER (PARTITION BY facility_id, sensor_id ORDER BY begins),
                 begins + INTERVAL 30 MINUTE, TIMESTAMP '2025-03-19 23:45:00') AS ends
    FROM sensor_readings
), held AS (
    SELECT *, greatest(begins, measurement_date) AS since,
           least(ends, measurement_date + INTERVAL 1 DAY) AS till
    FROM (SELECT *, unnest([begins::DATE, begins::DATE + 1]) AS measurement_date FROM spans)
    WHERE since < till
), loads AS (
    SELECT moments.facility_id, moments.measurement_date, moments.since, sum(power_kw) AS kw
    FROM (SELECT DISTINCT facility_id, measurement_date, since FROM held) moments
    JOIN held ON held.facility_id = moments.facility_id
             AND held.since <= moments.since AND moments.since < held.till
    GROUP BY ALL
)
SELECT facility_id, measurement_date, count(DISTINCT sensor_id) AS sensors,
       sum(power_kw * (epoch_us(till) - epoch_us(since)) / 3.6e9) AS energy_kwh,
       energy_kwh * 0.08 AS energy_cost_usd,
       sum(epoch_us(till) - epoch_us(since)) / 3.6e9 / (sensors * 24) * 100 AS coverage_pct,
       max(peak) AS peak_power_kw
FROM held
JOIN (SELECT facility_id, measurement_date, max(kw) AS peak FROM loads GROUP BY ALL)
    USING (facility_id, measurement_date)
GROUP BY facility_id, measurement_date
