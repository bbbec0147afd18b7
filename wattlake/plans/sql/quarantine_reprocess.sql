-- uses: typed_readings, gated_silver_promotion
SELECT q.reading_id, q.measurement_timestamp, q.facility_id, q.source_region AS eia_region,
       CASE WHEN q.measurement_timestamp IS NULL OR f.facility_id IS NULL THEN 'unusable'
            WHEN s.reading_id IS NOT NULL THEN 'superseded'
            WHEN q.energy_demand_mwh >= 0 THEN 'releasable' ELSE 'refetch' END AS outcome,
       s.reading_id AS replacement_reading_id,
       CASE outcome WHEN 'superseded' THEN s.energy_demand_mwh
                    WHEN 'releasable' THEN q.energy_demand_mwh END AS energy_demand_mwh
FROM typed_readings q
LEFT JOIN facilities f ON q.facility_id = f.facility_id
LEFT JOIN gated_silver_promotion s
       ON q.measurement_timestamp = s.measurement_timestamp AND q.facility_id = s.facility_id
      AND q.source_region IS NOT DISTINCT FROM s.source_region
WHERE q._is_valid IS NOT TRUE
