-- Takings per month and pay method, from the last upload of each key.
WITH winners AS (
    SELECT * FROM receipt_uploads
    WHERE receipt_id IS NOT NULL AND sold_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY receipt_id, sold_at ORDER BY upload_no DESC) = 1
)
SELECT date_trunc('month', sold_at)::DATE AS month_start,
    coalesce(pay_method, '(none)') AS pay_method, count(*) AS receipt_count,
    coalesce(sum(total_cents), 0)::BIGINT AS total_cents,
    count(*) FILTER (total_cents < 0) AS refund_count
FROM winners
GROUP BY ALL
