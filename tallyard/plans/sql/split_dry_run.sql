-- The rows per period of each planned split, by a range join.
WITH moments(table_name, date_column, moment) AS (
    SELECT 'device_sessions', 'created_on', created_on FROM device_sessions
    UNION ALL SELECT 'device_sessions', 'closed_on', closed_on FROM device_sessions
    UNION ALL SELECT 'stored_receipts', 'sold_at', sold_at FROM stored_receipts
    UNION ALL SELECT 'queue_messages', 'enqueued_at', enqueued_at FROM queue_messages
    UNION ALL SELECT 'app_log', 'logged_at', logged_at FROM app_log
), usable AS MATERIALIZED (
    SELECT * FROM split_requests
    WHERE interval_months >= 1 AND table_name || '.' || date_column IN (
        'device_sessions.created_on', 'device_sessions.closed_on', 'stored_receipts.sold_at',
        'queue_messages.enqueued_at', 'app_log.logged_at')
), periods AS (
    SELECT *, unnest(
        range(date_trunc('month', split_start), split_end, to_months(interval_months))
    )::DATE AS period_start
    FROM usable
), counts AS (
    SELECT split_id, p.table_name, p.date_column, period_start,
        (period_start + to_months(interval_months))::DATE - 1 AS period_end,
        count(moment) AS row_count
    FROM periods p LEFT JOIN moments m
        ON m.table_name = p.table_name AND m.date_column = p.date_column
        AND moment >= period_start AND moment < period_start + to_months(interval_months)
    GROUP BY ALL
)
SELECT split_id, period_start, period_end, row_count,
    coalesce(row_count / table_rows, 0) AS table_share
FROM counts
LEFT JOIN (SELECT table_name, date_column, count(*) AS table_rows FROM moments GROUP BY ALL)
    USING (table_name, date_column)
