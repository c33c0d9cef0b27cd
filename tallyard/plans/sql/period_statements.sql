-- Each requested statement, by a range join of requests and receipts.
WITH months AS (
    SELECT request_id, interval_months,
        report_year::HUGEINT * 12 + (year_part::HUGEINT - 1) * interval_months AS first_month
    FROM period_requests
    WHERE interval_months >= 1 AND report_year BETWEEN 1753 AND 9999
), usable AS MATERIALIZED (
    SELECT * FROM months
    WHERE first_month >= 1753 * 12 AND first_month + interval_months <= 10000 * 12
), periods AS (
    SELECT request_id, device_id,
        make_date((first_month // 12)::INT, (first_month % 12 + 1)::INT, 1) AS start_date,
        (start_date + to_months(usable.interval_months))::DATE - 1 AS end_date
    FROM period_requests LEFT JOIN usable USING (request_id)
)
SELECT request_id, start_date, end_date, count(receipt_id) AS receipt_count,
    coalesce(sum(total_cents), 0)::BIGINT AS total_cents,
    count(DISTINCT sold_at::DATE) AS selling_days
FROM periods p LEFT JOIN stored_receipts r
    ON r.device_id = p.device_id AND sold_at::DATE BETWEEN start_date AND end_date
GROUP BY ALL
