-- The readings of listed facilities' sensors, after corrections.
WITH fields AS (
    SELECT message_offset, document ->> '$.facility_id' AS facility_id,
           document ->> '$.sensor_id' AS sensor_id, document ->> '$.measured_at' AS time_text,
           document ->> '$.power_kw' AS power_text
    FROM (SELECT message_offset, valid_json(value) AS document FROM sensor_messages)
), last_messages AS (
    SELECT facility_id, sensor_id, parse_instant(time_text) AS measured_at,
           parse_number(power_text) AS power_kw
    FROM fields
    QUALIFY row_number() OVER (PARTITION BY facility_id, sensor_id, measured_at
                               ORDER BY message_offset DESC) = 1
)
SELECT * FROM last_messages SEMI JOIN facilities USING (facility_id)
WHERE sensor_id <> '' AND measured_at IS NOT NULL AND power_kw >= 0
