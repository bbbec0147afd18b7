-- uses: demand_response_records
SELECT response_id, record_index, eia_period, eia_respondent, eia_respondent_name, eia_type,
       eia_type_name, eia_value, eia_value_units,
       coalesce(g.facility_id, 'UNKNOWN-' || eia_region) AS facility_id, eia_region,
       strftime(fetched, '%Y-%m-%dT%H:%M:%S.%f') AS _ingestion_timestamp,
       'EIA_API' AS _source_system, 'electricity/rto/region-data' AS _source_endpoint,
       'eia_' || eia_region || strftime(fetched, '_%Y%m%d_%H%M%S') AS _batch_id,
       eia_value IS NOT NULL AS _is_valid
FROM demand_response_records LEFT JOIN grid_regions g USING (eia_region)
WHERE verdict = 'kept'
