-- Every conversation's first attempt, found by walking down from the roots.
WITH RECURSIVE reached AS (
    SELECT conversation_id, conversation_id AS root_id, 0 AS depth
    FROM dialog_endpoints e
    WHERE NOT EXISTS (SELECT 1 FROM dialog_endpoints p WHERE p.conversation_id = e.retry_of)
    UNION ALL
    SELECT e.conversation_id, root_id, depth + 1
    FROM reached r JOIN dialog_endpoints e ON e.retry_of = r.conversation_id
), chains AS (
    SELECT root_id, count(DISTINCT conversation_id) AS chain_size, count(seq) AS chain_messages
    FROM reached LEFT JOIN queue_messages USING (conversation_id)
    GROUP BY root_id
)
SELECT conversation_id, root_id, depth, chain_size, chain_messages
FROM dialog_endpoints LEFT JOIN reached USING (conversation_id) LEFT JOIN chains USING (root_id)
