-- The views with fewer than ten days left.
SELECT view_id, view_name, last_date, (last_date - DATE '2016-07-22')::INT AS days_left
FROM view_control
WHERE days_left < 10
