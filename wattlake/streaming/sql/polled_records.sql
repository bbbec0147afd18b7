-- Every element of every poll response that is an array.
SELECT response_id, project_id, fetched_at, unnest(json_extract(document, '$[*]')) AS record,
       unnest(range(json_array_length(document)::BIGINT))::INT AS record_index
FROM (SELECT *, valid_json(body) AS document FROM rfi_responses)
WHERE json_type(document) = 'ARRAY'
