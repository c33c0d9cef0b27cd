-- The receipts outside the range of their member.
WITH members AS (SELECT * FROM view_members WHERE view_name = 'stored_receipts')
SELECT receipt_id, sold_at, member_name,
    CASE WHEN range_start IS NULL THEN 'unknown_member'
         WHEN sold_at < range_start THEN 'before'
         WHEN sold_at >= range_end THEN 'after' END AS violation,
    (SELECT min(m.member_name) FROM members m
     WHERE m.range_start <= r.sold_at AND r.sold_at < m.range_end) AS home_member
FROM stored_receipts r LEFT JOIN members USING (member_name)
WHERE violation IS NOT NULL
