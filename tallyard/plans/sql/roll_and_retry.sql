-- What becomes of the uploads without a member once the receipt view has been rolled.
WITH members AS (
    SELECT last_day(last_date) + 1 AS range_start, range_start + INTERVAL 6 MONTH AS range_end,
        view_name || strftime(range_start, '_%Y_%m')
            || strftime(range_start + INTERVAL 5 MONTH, '_%m') AS member_name
    FROM view_control
    WHERE view_name = 'stored_receipts' AND last_date < DATE '2016-08-01'
), placed AS (
    SELECT *,
        (SELECT min(m.member_name) FROM members m
         WHERE m.range_start <= u.sold_at AND u.sold_at < m.range_end) AS home,
        upload_no > min(upload_no) OVER (PARTITION BY receipt_id, sold_at) OR EXISTS (
            SELECT 1 FROM stored_receipts r
            WHERE r.receipt_id = u.receipt_id AND r.sold_at = u.sold_at) AS taken
    FROM (SELECT DISTINCT * FROM receipt_uploads) u
    WHERE receipt_id IS NOT NULL AND sold_at IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM view_members
        WHERE view_name = 'stored_receipts' AND range_start <= sold_at AND sold_at < range_end)
)
SELECT upload_no, receipt_id, sold_at,
    CASE WHEN home IS NULL THEN 'no_period'
         WHEN taken THEN 'duplicate_key' ELSE 'inserted' END AS status,
    if(status = 'inserted', home, NULL) AS member_name
FROM placed
