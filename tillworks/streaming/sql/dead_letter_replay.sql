-- uses: valid_payloads
SELECT
    message_id,
    CASE WHEN event_id IS NULL THEN 'dead' WHEN repair_id IS NULL THEN 'live' ELSE 'replayed' END AS outcome,
    accepted.* EXCLUDE message_id
FROM sale_messages
LEFT JOIN (
    FROM valid_payloads QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY repair_id NULLS FIRST) = 1
) AS accepted USING (message_id)
