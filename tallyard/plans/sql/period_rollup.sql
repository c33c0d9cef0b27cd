-- Each depot's takings per month, quarter, half-year and year, and their change.
WITH placed AS (
    SELECT r.*, coalesce(depot, '(none)') AS depot, unnest([1, 3, 6, 12]) AS interval_months
    FROM stored_receipts r LEFT JOIN devices USING (device_id)
), totals AS (
    SELECT interval_months,
        make_date(year(sold_at), (month(sold_at) - 1) // interval_months * interval_months + 1, 1)
            AS period_start,
        depot, count(*) AS receipt_count, coalesce(sum(total_cents), 0)::BIGINT AS total_cents,
        count(DISTINCT device_id) AS device_count
    FROM placed
    GROUP BY ALL
)
SELECT t.*, t.total_cents - earlier.total_cents AS change_cents
FROM totals t LEFT JOIN totals earlier
    ON earlier.interval_months = t.interval_months AND earlier.depot = t.depot
    AND earlier.period_start + to_months(earlier.interval_months) = t.period_start
