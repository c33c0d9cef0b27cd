-- The receipt table after the last upload of each key has been merged into it.
WITH members AS (SELECT * FROM view_members WHERE view_name = 'stored_receipts'),
winners AS (
    SELECT * FROM (
        SELECT *,
            (SELECT min(m.member_name) FROM members m
             WHERE m.range_start <= u.sold_at AND u.sold_at < m.range_end) AS member_name
        FROM receipt_uploads u)
    WHERE receipt_id IS NOT NULL AND member_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY receipt_id, sold_at ORDER BY upload_no DESC) = 1
)
SELECT receipt_id, sold_at, member_name, device_id, pay_method, total_cents,
    CASE WHEN EXISTS (SELECT 1 FROM stored_receipts r
                      WHERE r.receipt_id = w.receipt_id AND r.sold_at = w.sold_at)
         THEN 'updated' ELSE 'inserted' END AS origin
FROM winners w
UNION ALL
SELECT receipt_id, sold_at, member_name, device_id, pay_method, total_cents, 'kept'
FROM stored_receipts ANTI JOIN winners USING (receipt_id, sold_at)
