-- uses: energy_silver, energy_bronze_ingest
WITH candidates AS (
    SELECT measurement_timestamp, facility_id, source_region, energy_demand_mwh, bronze_batch_id,
           bronze_ingestion_timestamp, false AS is_incoming, reading_id AS id, 0 AS record_index
    FROM typed_readings
    UNION ALL
    SELECT parse_wall_clock(eia_period), facility_id, eia_region, parse_number(eia_value),
           _batch_id, parse_wall_clock(_ingestion_timestamp), true, response_id, record_index
    FROM energy_bronze_ingest
), merged AS (
    SELECT * FROM candidates SEMI JOIN facilities USING (facility_id)
    QUALIFY row_number() OVER (
        PARTITION BY measurement_timestamp, facility_id, source_region
        ORDER BY bronze_ingestion_timestamp DESC NULLS LAST, is_incoming, id, record_index) = 1
        AND measurement_timestamp IS NOT NULL AND energy_demand_mwh >= 0
)
SELECT coalesce(m.measurement_timestamp, s.measurement_timestamp) AS measurement_timestamp,
       coalesce(m.facility_id, s.facility_id) AS facility_id,
       coalesce(m.source_region, s.source_region) AS source_region,
       CASE WHEN s.facility_id IS NULL THEN 'insert' WHEN m.facility_id IS NULL THEN 'delete'
            WHEN is_incoming THEN 'update' ELSE 'unchanged' END AS action,
       s.energy_demand_mwh AS previous_demand_mwh, m.energy_demand_mwh,
       CASE WHEN m.energy_demand_mwh < 5000 THEN 'low' WHEN m.energy_demand_mwh > 15000 THEN 'high'
            WHEN m.energy_demand_mwh IS NOT NULL THEN 'medium' END AS demand_tier,
       m.bronze_batch_id
FROM merged m FULL JOIN energy_silver s
  ON m.measurement_timestamp = s.measurement_timestamp AND m.facility_id = s.facility_id
 AND m.source_region IS NOT DISTINCT FROM s.source_region
