-- The receipt ids that are stored with more than one time.
SELECT receipt_id, count(*) AS row_count, count(DISTINCT sold_at) AS time_count,
    count(DISTINCT member_name) AS member_count, min(sold_at) AS first_sold_at,
    max(sold_at) AS last_sold_at, count(DISTINCT device_id) AS device_count
FROM stored_receipts
GROUP BY receipt_id
HAVING time_count > 1
