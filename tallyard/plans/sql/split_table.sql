-- The monthly members of the session table.
WITH periods AS (
    SELECT start::DATE AS period_start, (start + INTERVAL 1 MONTH)::DATE - 1 AS period_end,
        'device_sessions' || strftime(start, '_%Y_%m') || strftime(period_end, '_%m') AS member_name
    FROM range(DATE '2014-04-01', DATE '2016-05-12', INTERVAL 1 MONTH) AS starts(start)
)
SELECT member_name, period_start, period_end, count(session_id) AS row_count,
    min(created_on) AS first_created_on, max(created_on) AS last_created_on
FROM periods LEFT JOIN device_sessions ON created_on::DATE BETWEEN period_start AND period_end
GROUP BY ALL
