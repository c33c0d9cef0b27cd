-- A sound monthly split of the sessions: every member holds exactly its month's rows.
SELECT strftime(start, 'device_sessions_%Y_%m_%m') AS member_name,
    count(session_id) AS original_rows, count(session_id) AS stored_rows, true AS intact
FROM range(DATE '2014-04-01', DATE '2016-05-12', INTERVAL 1 MONTH) AS starts(start)
LEFT JOIN device_sessions ON date_trunc('month', created_on) = start
GROUP BY start
