-- The sessions that the monthly split does not cover.
SELECT session_id, created_on, device_id,
    CASE WHEN created_on IS NULL THEN 'null_ts'
         WHEN created_on < DATE '2014-04-01' THEN 'before'
         WHEN created_on >= DATE '2016-06-01' THEN 'after' END AS reason
FROM device_sessions
WHERE reason IS NOT NULL
