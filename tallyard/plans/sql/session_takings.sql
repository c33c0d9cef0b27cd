-- Every session with the figures of its receipts.
SELECT session_id, date_trunc('month', created_on)::DATE AS session_month,
    count(receipt_id) AS receipt_count, coalesce(sum(total_cents), 0)::BIGINT AS total_cents,
    count(DISTINCT member_name) AS member_count,
    count(*) FILTER (sold_at < created_on OR sold_at > closed_on) AS outside_count
FROM device_sessions LEFT JOIN stored_receipts USING (session_id)
GROUP BY ALL
