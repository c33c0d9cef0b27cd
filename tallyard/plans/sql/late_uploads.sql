-- Per receipt member, the uploads that came after its period had ended.
WITH members AS (SELECT * FROM view_members WHERE view_name = 'stored_receipts'),
placed AS (
    SELECT *,
        (SELECT min(m.member_name) FROM members m
         WHERE m.range_start <= u.sold_at AND u.sold_at < m.range_end) AS member_name
    FROM (SELECT DISTINCT * FROM receipt_uploads) u
), timed AS (
    SELECT *, received_at >= range_end AS late FROM members LEFT JOIN placed USING (member_name)
)
SELECT member_name, count(upload_no) AS upload_count, count(*) FILTER (late) AS late_count,
    coalesce(sum(total_cents) FILTER (late), 0)::BIGINT AS late_cents,
    count(DISTINCT device_id) FILTER (late) AS late_devices,
    (max(received_at::DATE - range_end) FILTER (late))::INT AS max_days_late
FROM timed
GROUP BY member_name
