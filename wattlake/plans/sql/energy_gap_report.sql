-- uses: hourly_series
SELECT facility_id, source_region, hour_start + INTERVAL 1 HOUR AS gap_start,
       next_hour - INTERVAL 1 HOUR AS gap_end, step - 1 AS missing_hours,
       (SELECT count(DISTINCT date_trunc('hour', measurement_timestamp)) FROM typed_readings r
        WHERE r.facility_id = h.facility_id AND r.source_region = h.source_region
          AND r.measurement_timestamp >= h.hour_start + INTERVAL 1 HOUR
          AND r.measurement_timestamp < h.next_hour) AS rejected_hours
FROM hourly_series h WHERE step > 1
