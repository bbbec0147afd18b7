-- uses: typed_readings
WITH pulls AS (
    SELECT facility_id, source_region AS eia_region, measurement_timestamp,
           bronze_ingestion_timestamp AS valid_from, arg_min(energy_demand_mwh, reading_id) AS mwh
    FROM typed_readings
    WHERE facility_id IS NOT NULL AND source_region IS NOT NULL AND energy_demand_mwh IS NOT NULL
      AND measurement_timestamp IS NOT NULL AND bronze_ingestion_timestamp IS NOT NULL
    GROUP BY ALL
), versions AS (
    SELECT * FROM pulls
    QUALIFY mwh IS DISTINCT FROM lag(mwh) OVER (
        PARTITION BY facility_id, eia_region, measurement_timestamp ORDER BY valid_from)
)
SELECT facility_id, eia_region, measurement_timestamp,
       (row_number() OVER history)::INT AS version_number, valid_from,
       lead(valid_from) OVER history AS valid_to, mwh AS energy_demand_mwh,
       mwh - lag(mwh) OVER history AS change_mwh
FROM versions
WINDOW history AS (PARTITION BY facility_id, eia_region, measurement_timestamp ORDER BY valid_from)
