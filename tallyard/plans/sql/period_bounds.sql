-- The first and last day of each requested part of a year.
WITH months AS (
    SELECT request_id, interval_months,
        report_year::HUGEINT * 12 + (year_part::HUGEINT - 1) * interval_months AS first_month
    FROM period_requests
    WHERE interval_months >= 1 AND report_year BETWEEN 1753 AND 9999
), usable AS MATERIALIZED (
    SELECT * FROM months
    WHERE first_month >= 1753 * 12 AND first_month + interval_months <= 10000 * 12
)
SELECT request_id,
    make_date((first_month // 12)::INT, (first_month % 12 + 1)::INT, 1) AS start_date,
    (start_date + to_months(usable.interval_months))::DATE - 1 AS end_date
FROM period_requests LEFT JOIN usable USING (request_id)
