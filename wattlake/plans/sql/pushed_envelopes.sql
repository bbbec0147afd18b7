-- Every element of every push that is an array or a lone object.
WITH pushes AS (
    SELECT *, valid_json(body) AS document,
           CASE json_type(document) WHEN 'ARRAY' THEN json_extract(document, '$[*]')
                                    WHEN 'OBJECT' THEN [document] END AS envelopes
    FROM envelope_pushes
), elements AS (
    SELECT push_id, received_at, unnest(range(len(envelopes)))::INT AS envelope_index,
           unnest(envelopes) AS envelope
    FROM pushes
)
SELECT *, json_extract(envelope, '$.data') AS data,
       coalesce(nullif(data ->> '$.source', ''), 'unknown') AS source,
       CASE WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'wrong_shape'
            WHEN json_type(data) IS DISTINCT FROM 'OBJECT' THEN 'no_data' END AS reason
FROM elements
