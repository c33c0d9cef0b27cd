-- What the log's name and its backup show after a failed and after a successful publication.
WITH stages(stage, object_name, whole) AS (
    VALUES ('after_failure', 'app_log', true),
           ('after_publish', 'app_log', false),
           ('after_publish', 'app_log_bck', true)
)
SELECT stage, object_name, count(log_id) AS row_count, min(logged_at) AS first_logged_at,
    max(logged_at) AS last_logged_at, coalesce(sum(length(log_text)), 0)::BIGINT AS text_chars
FROM stages LEFT JOIN app_log
    ON whole OR (logged_at >= DATE '2014-04-01' AND logged_at < DATE '2016-04-01')
GROUP BY ALL
