-- A range of sessions, taken from the unsplit table.
SELECT session_id, created_on, device_id, train_no,
    'device_sessions_2015_' || if(created_on < DATE '2015-05-01', '02_04', '05_07') AS member_name
FROM device_sessions
WHERE created_on >= TIMESTAMP '2015-03-15 12:00:00' AND created_on < DATE '2015-08-01'
