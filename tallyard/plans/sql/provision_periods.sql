-- The receipt members once the half-years up to the end of 2017 exist.
WITH periods AS (
    SELECT start::DATE AS period_start, (start + INTERVAL 6 MONTH)::DATE - 1 AS period_end,
        'stored_receipts' || strftime(start, '_%Y_%m') || strftime(period_end, '_%m') AS member_name
    FROM range(DATE '2015-07-01', DATE '2018-01-01', INTERVAL 6 MONTH) AS starts(start)
)
SELECT member_name, range_start, range_end, false AS is_new,
    (SELECT count(*) FROM stored_receipts r WHERE r.member_name = m.member_name) AS row_count
FROM view_members m
WHERE view_name = 'stored_receipts'
UNION ALL
SELECT member_name, period_start, period_end + 1, true, 0
FROM periods ANTI JOIN view_members USING (member_name)
