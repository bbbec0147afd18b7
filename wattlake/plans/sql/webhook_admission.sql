-- uses: judged_deliveries
SELECT delivery_id, signature_valid,
       CASE WHEN NOT signature_valid THEN 401 WHEN reason IS NULL THEN 200 ELSE 400 END
           AS status_code,
       CASE status_code WHEN 401 THEN 'invalid_signature' WHEN 400 THEN 'invalid_json'
                        ELSE 'accepted' END AS outcome,
       CASE WHEN reason IS NULL THEN coalesce(ticket ->> '$.ticket_id', '') END AS ticket_id
FROM judged_deliveries
