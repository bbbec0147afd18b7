-- Every webhook delivery with its ticket and, if it is refused, the reason.
WITH decoded AS (
    SELECT *, coalesce(signature = signature_of(body), false) AS signature_valid,
           TRY(decode(body)) AS text
    FROM webhook_deliveries
), parsed AS (
    SELECT *, valid_json(text) AS document FROM decoded
)
SELECT *, CASE WHEN NOT signature_valid THEN 'invalid_signature'
               WHEN document IS NULL THEN 'invalid_json'
               WHEN json_type(document) <> 'OBJECT' THEN 'wrong_shape' END AS reason,
       CASE WHEN json_exists(document, '$.freshdesk_webhook')
            THEN json_extract(document, '$.freshdesk_webhook') ELSE document END AS ticket
FROM parsed
