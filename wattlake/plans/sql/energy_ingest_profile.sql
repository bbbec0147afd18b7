SELECT count(*) AS total_records, count(DISTINCT eia_region) AS regions,
       count(DISTINCT facility_id) AS facilities,
       min(parse_wall_clock(eia_period)) AS first_period,
       max(parse_wall_clock(eia_period)) AS last_period,
       count(*) FILTER (_is_valid) AS valid_records
FROM energy_readings
