-- Three quarterly views after each of three daily runs; one of them rolls a day late.
WITH times AS (
    SELECT 'device_sessions' AS view_name, created_on AS moment FROM device_sessions
    UNION ALL SELECT 'dialog_endpoints', opened_at FROM dialog_endpoints
    UNION ALL SELECT 'receipt_corrections', changed_at FROM receipt_corrections
), runs AS (
    SELECT DATE '2016-06-20' + days::INT AS run_day, view_name, DATE '2016-06-21' AS due_on,
        due_on + (view_name = 'dialog_endpoints')::INT AS rolled_on,
        if(run_day >= rolled_on, DATE '2016-12-31', DATE '2016-06-30') AS last_date
    FROM range(3) AS counted(days),
        unnest(['device_sessions', 'dialog_endpoints', 'receipt_corrections']) AS names(view_name)
)
SELECT run_day, view_name,
    CASE run_day WHEN rolled_on THEN 'rolled' WHEN due_on THEN 'failed' ELSE 'not_due' END AS status,
    last_date,
    10 + (run_day >= rolled_on)::BIGINT AS member_count,
    (SELECT count(*) FROM times t WHERE t.view_name = r.view_name
        AND moment >= DATE '2014-01-01' AND moment < last_date + 1) AS visible_rows,
    (rolled_on > due_on AND run_day >= due_on)::BIGINT AS logged_failures
FROM runs r
