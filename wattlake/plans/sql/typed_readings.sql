-- Bronze energy under its Silver names and types, with each row's place among those of its key.
WITH typed AS (
    SELECT reading_id, parse_wall_clock(eia_period) AS measurement_timestamp,
           eia_respondent AS eia_region_code, eia_respondent_name AS eia_region_name,
           eia_type AS measurement_type_code, eia_type_name AS measurement_type_name,
           parse_number(eia_value) AS energy_demand_mwh, eia_value_units AS energy_units,
           facility_id, eia_region AS source_region,
           parse_wall_clock(_ingestion_timestamp) AS bronze_ingestion_timestamp,
           _source_system AS source_system, _source_endpoint, _batch_id AS bronze_batch_id,
           _is_valid
    FROM energy_readings
)
SELECT *, measurement_timestamp::DATE AS measurement_date,
       row_number() OVER (PARTITION BY measurement_timestamp, facility_id, source_region
                          ORDER BY bronze_ingestion_timestamp DESC NULLS LAST, reading_id) AS place
FROM typed
