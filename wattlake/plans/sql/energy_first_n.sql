-- uses: demand_response_records
SELECT eia_region,
       row_number() OVER (PARTITION BY eia_region ORDER BY period, response_id, record_index)::INT
           AS row_position,
       response_id, record_index, eia_period, eia_value
FROM demand_response_records WHERE verdict = 'kept' QUALIFY row_position <= 500
