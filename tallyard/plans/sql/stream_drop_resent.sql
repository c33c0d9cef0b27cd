-- The first message with each data body.
SELECT seq, conversation_id, enqueued_at, length(body)::INT AS body_chars
FROM queue_messages
WHERE message_type = 'DeviceMessage' AND body IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY body)
