-- Each message's kind.
SELECT seq, conversation_id,
    CASE message_type WHEN 'DeviceMessage' THEN 'data' WHEN 'Broker/Error' THEN 'error'
         WHEN 'Broker/EndDialog' THEN 'end_dialog' ELSE 'other' END AS kind
FROM queue_messages
