-- Each session's January-aligned period at five widths, by a range join to all parts of its year.
WITH asked AS (SELECT *, unnest([1, 3, 5, 6, 12]) AS width FROM device_sessions),
numbered AS (
    SELECT *, unnest(range(12 // width))::INT AS part
    FROM (SELECT DISTINCT date_trunc('year', created_on) AS january, width FROM asked)
), parts AS (
    SELECT width, (january + to_months(part * width))::DATE AS start_date,
        (start_date + to_months(width))::DATE - 1 AS end_date
    FROM numbered
)
SELECT session_id, a.width AS interval_months, start_date, end_date,
    coalesce(created_on <= end_date::TIMESTAMP, false) AS midnight_match
FROM asked a
LEFT JOIN parts p ON p.width = a.width AND created_on::DATE BETWEEN start_date AND end_date
