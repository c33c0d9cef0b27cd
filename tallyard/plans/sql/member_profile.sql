-- The size, span and busiest device of each receipt member.
WITH busiest AS (
    SELECT member_name, device_id AS top_device_id, count(*) AS top_rows
    FROM stored_receipts
    WHERE device_id IS NOT NULL
    GROUP BY member_name, device_id
    QUALIFY row_number() OVER (PARTITION BY member_name ORDER BY top_rows DESC, device_id) = 1
)
SELECT member_name, count(receipt_id) AS row_count,
    coalesce(row_count / nullif(sum(row_count) OVER (), 0), 0) AS view_share,
    min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
    coalesce(sum(total_cents), 0)::BIGINT AS total_cents,
    count(DISTINCT device_id) AS device_count, any_value(top_device_id) AS top_device_id,
    coalesce(any_value(top_rows), 0) AS top_device_rows
FROM view_members
LEFT JOIN stored_receipts USING (member_name)
LEFT JOIN busiest USING (member_name)
WHERE view_name = 'stored_receipts'
GROUP BY member_name
