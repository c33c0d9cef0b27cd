-- The null and repeated keys among the uploads.
SELECT receipt_id, sold_at, count(*) AS row_count,
    if(receipt_id IS NULL OR sold_at IS NULL, 'null_key', 'duplicate_key') AS violation
FROM receipt_uploads
GROUP BY receipt_id, sold_at
HAVING receipt_id IS NULL OR sold_at IS NULL OR count(*) > 1
