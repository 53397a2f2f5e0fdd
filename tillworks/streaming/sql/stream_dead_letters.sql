-- uses: checked_messages
SELECT message_id, received_at, reason, payload FROM checked_messages WHERE reason IS NOT NULL
