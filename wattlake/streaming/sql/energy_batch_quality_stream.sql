WITH readings AS (
    SELECT *, count(*) OVER (PARTITION BY _batch_id, eia_period, facility_id, eia_region) AS copies,
           facility_id IN (SELECT facility_id FROM grid_regions) AS is_listed
    FROM energy_readings
)
SELECT _batch_id AS bronze_batch_id, count(*) AS records,
       3 * count(*) - count(eia_period) - count(facility_id) - count(eia_value) AS null_cells,
       count(*) FILTER (parse_number(eia_value) NOT BETWEEN 0 AND 100000) AS out_of_range,
       count(*) FILTER (copies > 1) AS duplicate_records,
       count(*) FILTER (is_listed IS NOT TRUE) AS invalid_facilities,
       null_cells + out_of_range + duplicate_records + invalid_facilities = 0 AS passed
FROM readings GROUP BY _batch_id
