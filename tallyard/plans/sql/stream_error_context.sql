-- The data messages in the ten minutes before each broker error, by a range join.
SELECT e.seq, e.conversation_id, count(d.seq) AS context_count, min(d.seq) AS first_data_seq,
    max(d.seq) AS last_data_seq
FROM (SELECT * FROM queue_messages WHERE message_type = 'Broker/Error') e
LEFT JOIN (SELECT * FROM queue_messages WHERE message_type = 'DeviceMessage') d
    ON d.conversation_id = e.conversation_id AND d.seq < e.seq
    AND d.enqueued_at BETWEEN e.enqueued_at - INTERVAL 10 MINUTE AND e.enqueued_at
GROUP BY ALL
