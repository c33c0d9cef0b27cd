-- The named periods of each split request.
WITH usable AS MATERIALIZED (
    SELECT * FROM split_requests WHERE table_name IS NOT NULL AND interval_months >= 1
), periods AS (
    SELECT *, unnest(
        range(date_trunc('month', split_start), split_end, to_months(interval_months))
    )::DATE AS period_start
    FROM usable
)
SELECT split_id, period_start,
    (period_start + to_months(interval_months))::DATE - 1 AS period_end,
    period_end + 1 AS period_end_excl,
    table_name || strftime(period_start, '_%Y_%m') || strftime(period_end, '_%m') AS member_name
FROM periods
