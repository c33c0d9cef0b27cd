-- The registry after every due view has gained half a year.
WITH gained AS (
    SELECT view_id, view_name, last_day(last_date + INTERVAL 6 MONTH) AS period_end,
        view_name || strftime(last_day(last_date) + 1, '_%Y_%m') || strftime(period_end, '_%m')
            AS member_name
    FROM view_control
    WHERE last_date < DATE '2016-08-01'
), members AS (
    SELECT member_name, view_name FROM view_members
    UNION SELECT member_name, view_name FROM gained ANTI JOIN view_members USING (member_name)
)
SELECT view_id, v.view_name, g.member_name AS new_member,
    coalesce(g.period_end, v.last_date) AS last_date,
    (SELECT count(*) FROM members m WHERE m.view_name = v.view_name) AS member_count
FROM view_control v LEFT JOIN gained g USING (view_id)
