-- What becomes of each upload that is inserted through the receipt view.
WITH members AS (SELECT * FROM view_members WHERE view_name = 'stored_receipts'),
placed AS (
    SELECT *,
        (SELECT min(m.member_name) FROM members m
         WHERE m.range_start <= u.sold_at AND u.sold_at < m.range_end) AS home,
        upload_no > min(upload_no) OVER (PARTITION BY receipt_id, sold_at) OR EXISTS (
            SELECT 1 FROM stored_receipts r
            WHERE r.receipt_id = u.receipt_id AND r.sold_at = u.sold_at) AS taken
    FROM (SELECT DISTINCT * FROM receipt_uploads) u
)
SELECT upload_no, receipt_id, sold_at,
    CASE WHEN receipt_id IS NULL OR sold_at IS NULL THEN 'null_key'
         WHEN home IS NULL THEN 'no_period'
         WHEN taken THEN 'duplicate_key' ELSE 'inserted' END AS status,
    if(status = 'inserted', home, NULL) AS member_name
FROM placed
