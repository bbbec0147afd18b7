-- Every element of every response's data array, and whether it is kept or why it is skipped.
WITH arrays AS (
    SELECT *, json_extract(valid_json(body), '$.response.data') AS data FROM energy_responses
), elements AS (
    SELECT response_id, eia_region, utc_clock(fetched_at) AS fetched,
           unnest(json_extract(data, '$[*]')) AS record,
           unnest(range(json_array_length(data)::BIGINT))::INT AS record_index
    FROM arrays WHERE json_type(data) = 'ARRAY'
), records AS (
    SELECT response_id, record_index, eia_region, fetched,
           record ->> 'period' AS eia_period,
           record ->> 'respondent' AS eia_respondent,
           record ->> 'respondent-name' AS eia_respondent_name,
           record ->> 'type' AS eia_type,
           record ->> 'type-name' AS eia_type_name,
           record ->> 'value' AS eia_value,
           record ->> 'value-units' AS eia_value_units
    FROM elements
)
SELECT *, parse_wall_clock(eia_period) AS period, date_trunc('hour', fetched) AS last_hour,
       CASE WHEN eia_type IS DISTINCT FROM 'D' OR eia_respondent IS DISTINCT FROM eia_region
                THEN 'other_series'
            WHEN period IS NULL THEN 'bad_period'
            WHEN period NOT BETWEEN last_hour - INTERVAL 7 DAY AND last_hour THEN 'outside_window'
            ELSE 'kept' END AS verdict
FROM records
