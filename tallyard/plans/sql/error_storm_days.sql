-- Each day's broker errors against their median over the four weeks before.
WITH days AS (
    SELECT unnest(
        generate_series(min(enqueued_at)::DATE, max(enqueued_at)::DATE, INTERVAL 1 DAY)
    )::DATE AS queue_day
    FROM queue_messages
), counts AS (
    SELECT queue_day, count(seq) AS message_count,
        count(*) FILTER (message_type = 'Broker/Error') AS error_count
    FROM days LEFT JOIN queue_messages ON enqueued_at::DATE = queue_day
    GROUP BY queue_day
), compared AS (
    SELECT *, if(count(*) OVER recent >= 7, median(error_count) OVER recent, NULL) AS usual_errors
    FROM counts
    WINDOW recent AS (ORDER BY queue_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(error_count >= 5 AND error_count > 3 * usual_errors, false) AS is_storm
FROM compared
