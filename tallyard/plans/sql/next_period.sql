-- The next period of each due view, at its registered width.
SELECT view_id, if(interval_months >= 1, interval_months, 6) AS width_months,
    last_day(last_date) + 1 AS period_start,
    (period_start + to_months(width_months))::DATE - 1 AS period_end,
    period_end + 1 AS period_end_excl,
    view_name || strftime(period_start, '_%Y_%m') || strftime(period_end, '_%m') AS member_name
FROM view_control
WHERE last_date < DATE '2016-08-01'
