-- The half-years that views gain when they are rolled one step at a time until none is due.
WITH RECURSIVE steps AS (
    SELECT view_id, view_name, 0 AS round_no, NULL::DATE AS period_start, last_date AS period_end
    FROM view_control
    UNION ALL
    SELECT view_id, view_name, round_no + 1, last_day(period_end) + 1,
        last_day(period_end + INTERVAL 6 MONTH)
    FROM steps
    WHERE period_end < DATE '2016-08-01'
), named AS (
    SELECT * EXCLUDE (view_name),
        view_name || strftime(period_start, '_%Y_%m') || strftime(period_end, '_%m') AS member_name
    FROM steps
    WHERE round_no > 0
)
SELECT *, member_name IN (SELECT member_name FROM view_members) AS existed FROM named
