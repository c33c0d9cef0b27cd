-- Per page, its payload and whether it is stored itself or revisits an equal one.
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
owned AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS owner
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(owner = page_id, 'response', 'revisit') AS record_type, nullif(owner, page_id) AS refers_to
FROM owned
