-- Each quarter's takings, and those after the first instant of its last day.
WITH placed AS (
    SELECT *, date_trunc('quarter', sold_at)::DATE AS start_date,
        (start_date + INTERVAL 3 MONTH)::DATE - 1 AS end_date,
        sold_at::DATE = end_date AND sold_at::TIME > TIME '00:00:00' AS lost
    FROM stored_receipts
)
SELECT start_date, end_date, count(*) AS receipt_count,
    coalesce(sum(total_cents), 0)::BIGINT AS total_cents, count(*) FILTER (lost) AS lost_count,
    coalesce(sum(total_cents) FILTER (lost), 0)::BIGINT AS lost_cents
FROM placed
GROUP BY ALL
