-- The log's templates per module.
WITH masked AS (
    SELECT log_id, logged_at, coalesce(module_name, '(none)') AS module_name,
        regexp_replace(log_text, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}',
                       '<id>', 'g') AS without_ids,
        regexp_replace(without_ids, '''[^'']*''', '<name>', 'g') AS without_names,
        regexp_replace(without_names, '[0-9]+', '<n>', 'g') AS without_numbers,
        trim(regexp_replace(without_numbers, '[ \t\r\n]+', ' ', 'g'), ' ') AS template
    FROM app_log
    WHERE log_text IS NOT NULL
)
SELECT module_name, template, count(*) AS entry_count, min(logged_at) AS first_logged_at,
    max(logged_at) AS last_logged_at, min(log_id) AS example_log_id
FROM masked
GROUP BY ALL
