-- Each day's most conversations active at a starting instant, by a range join.
WITH spans AS (
    SELECT min(enqueued_at) AS first_at, max(enqueued_at) AS last_at
    FROM queue_messages
    GROUP BY conversation_id
), instants AS (
    SELECT moment, any_value(starts) AS starts, count(*) AS active
    FROM (SELECT first_at AS moment, count(*) AS starts FROM spans GROUP BY first_at)
    JOIN spans ON moment BETWEEN first_at AND last_at
    GROUP BY moment
)
SELECT moment::DATE AS queue_day, sum(starts)::BIGINT AS started, max(active) AS peak_active,
    first(moment ORDER BY active DESC, moment) AS peak_at
FROM instants
GROUP BY queue_day
