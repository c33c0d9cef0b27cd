-- Each covered session's five-month period, by a range join.
WITH periods AS (
    SELECT start::DATE AS period_start, (start + INTERVAL 5 MONTH)::DATE - 1 AS period_end,
        'device_sessions' || strftime(start, '_%Y_%m') || strftime(period_end, '_%m') AS member_name
    FROM range(DATE '2014-04-01', DATE '2016-05-12', INTERVAL 5 MONTH) AS starts(start)
)
SELECT session_id, created_on, period_start, period_end, member_name
FROM device_sessions JOIN periods ON created_on::DATE BETWEEN period_start AND period_end
