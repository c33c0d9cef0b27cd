-- The oldest message of every conversation.
SELECT conversation_id, seq, enqueued_at, message_type, body,
    count(*) OVER (PARTITION BY conversation_id) - 1 AS waiting_behind
FROM queue_messages
QUALIFY seq = min(seq) OVER (PARTITION BY conversation_id)
