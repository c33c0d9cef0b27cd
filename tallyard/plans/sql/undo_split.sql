-- The receipt view and the rows that its split left in the backup, as one table.
WITH shown AS (
    SELECT * EXCLUDE (member_name) FROM stored_receipts
    WHERE member_name IN (SELECT member_name FROM view_members WHERE view_name = 'stored_receipts')
    QUALIFY member_name = min(member_name) OVER (PARTITION BY receipt_id, sold_at)
)
SELECT * FROM shown
UNION ALL
SELECT * FROM receipt_backup b
WHERE (sold_at IS NULL OR sold_at < DATE '2013-07-01' OR sold_at >= DATE '2015-07-01')
    AND NOT EXISTS (SELECT 1 FROM shown s WHERE s.receipt_id = b.receipt_id AND s.sold_at = b.sold_at)
