-- Where the rows of each old receipt member go when the view is cut into quarters.
WITH members AS (SELECT * FROM view_members WHERE view_name = 'stored_receipts'),
starts AS (
    SELECT unnest(
        range(date_trunc('month', min(range_start)), max(range_end), INTERVAL 3 MONTH)
    ) AS start
    FROM members
), view_rows AS (
    SELECT *, row_number() OVER (PARTITION BY receipt_id, sold_at ORDER BY member_name) AS copy_no
    FROM stored_receipts SEMI JOIN members USING (member_name)
)
SELECT member_name AS old_member,
    CASE WHEN copy_no > 1 OR start IS NULL THEN 'left_behind'
         ELSE strftime(start, 'stored_receipts_%Y_%m') || strftime(start + INTERVAL 2 MONTH, '_%m')
    END AS new_member,
    count(*) AS row_count, coalesce(sum(total_cents), 0)::BIGINT AS total_cents
FROM view_rows LEFT JOIN starts ON sold_at >= start AND sold_at < start + INTERVAL 3 MONTH
GROUP BY ALL
