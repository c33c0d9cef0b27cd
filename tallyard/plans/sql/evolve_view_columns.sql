-- The receipt view with remark renamed and received_at added, after the uploads were inserted.
WITH members AS (SELECT * FROM view_members WHERE view_name = 'stored_receipts'),
firsts AS (
    SELECT *,
        (SELECT min(m.member_name) FROM members m
         WHERE m.range_start <= u.sold_at AND u.sold_at < m.range_end) AS home
    FROM (SELECT DISTINCT * FROM receipt_uploads WHERE receipt_id IS NOT NULL) u
    QUALIFY upload_no = min(upload_no) OVER (PARTITION BY receipt_id, sold_at)
)
SELECT receipt_id, sold_at, member_name, device_id, session_id, pay_method, total_cents,
    remark AS note, NULL::TIMESTAMP AS received_at
FROM stored_receipts SEMI JOIN members USING (member_name)
UNION ALL
SELECT receipt_id, sold_at, home, device_id, session_id, pay_method, total_cents, remark, received_at
FROM firsts ANTI JOIN stored_receipts USING (receipt_id, sold_at)
WHERE home IS NOT NULL
