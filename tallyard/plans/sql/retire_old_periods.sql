-- The receipt members on either side of an 18-month retention.
WITH members AS (
    SELECT member_name, range_end <= DATE '2015-01-22' AS archived
    FROM view_members
    WHERE view_name = 'stored_receipts'
)
SELECT member_name, if(archived, 'archived', 'live') AS state,
    count(receipt_id) FILTER (NOT archived) AS live_rows,
    count(receipt_id) FILTER (archived) AS archived_rows,
    coalesce(sum(total_cents) FILTER (archived), 0)::BIGINT AS archived_cents
FROM members LEFT JOIN stored_receipts USING (member_name)
GROUP BY ALL
