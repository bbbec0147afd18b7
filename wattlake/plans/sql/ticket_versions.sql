-- uses: webhook_intake_stream
WITH tickets AS (
    SELECT * REPLACE (parse_instant(updated_at) AS updated_at,
                      parse_instant(created_at) AS created_at), fold(status) AS state
    FROM webhook_intake_stream
)
SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC, delivery_id DESC)
              AS recency
FROM tickets WHERE ticket_id NOT IN ('', '0') AND updated_at IS NOT NULL
