-- The receipt table with every row in its home member, and one row per key there.
WITH members AS (SELECT * FROM view_members WHERE view_name = 'stored_receipts'),
placed AS (
    SELECT *, member_name AS found_in,
        (SELECT min(m.member_name) FROM members m
         WHERE m.range_start <= r.sold_at AND r.sold_at < m.range_end) AS home
    FROM stored_receipts r
)
SELECT receipt_id, sold_at, coalesce(home, found_in) AS member_name, device_id, total_cents,
    if(home <> found_in, found_in, NULL) AS moved_from
FROM placed
QUALIFY home IS NULL OR row_number() OVER (
    PARTITION BY receipt_id, sold_at ORDER BY home <> found_in, found_in) = 1
