-- Which of three tables can be split, and what is visible afterwards.
WITH all_rows AS (
    SELECT 'device_sessions' AS table_name, session_id AS id, created_on AS moment
    FROM device_sessions
    UNION ALL SELECT 'app_log', log_id, logged_at FROM app_log
    UNION ALL SELECT 'receipt_uploads', receipt_id, sold_at FROM receipt_uploads
), judged AS (
    SELECT table_name, moment >= DATE '2014-04-01' AND moment < DATE '2016-10-01' AS covered,
        id IS NULL OR count(*) OVER (PARTITION BY table_name, id, moment) > 1 AS bad
    FROM all_rows
), counts AS (
    SELECT table_name, count(bad) AS source_rows, count(*) FILTER (covered) AS covered_rows,
        count(*) FILTER (covered AND bad) AS bad_rows
    FROM (SELECT unnest(['device_sessions', 'app_log', 'receipt_uploads']) AS table_name)
    LEFT JOIN judged USING (table_name)
    GROUP BY ALL
)
SELECT table_name, if(bad_rows = 0, 'published', 'rolled_back') AS status, bad_rows,
    if(bad_rows = 0, 5, 0) AS member_count,
    if(bad_rows = 0, covered_rows, source_rows) AS visible_rows,
    if(bad_rows = 0, source_rows, NULL) AS backup_rows
FROM counts
