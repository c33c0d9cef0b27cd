-- How each member fits the members before it and the registry.
WITH measured AS (
    SELECT *,
        (range_start - (
            SELECT max(o.range_end) FROM view_members o
            WHERE o.view_name = m.view_name
                AND (o.range_start, o.member_name) < (m.range_start, m.member_name)
        ))::INT AS gap_days,
        (SELECT max(last_date) + 1 FROM view_control v WHERE v.view_name = m.view_name) AS bound,
        max(range_end) OVER (PARTITION BY view_name) AS reach,
        row_number() OVER (
            PARTITION BY view_name ORDER BY range_start DESC, member_name DESC) = 1 AS is_last
    FROM view_members m
)
SELECT member_name, view_name, gap_days,
    CASE sign(gap_days) WHEN 0 THEN 'joined' WHEN 1 THEN 'gap' WHEN -1 THEN 'overlap'
         ELSE 'first' END AS fit,
    CASE WHEN bound IS NULL THEN 'unregistered'
         WHEN range_end > bound THEN 'past_limit'
         WHEN is_last AND reach < bound THEN 'short' ELSE 'ok' END AS registry_fit
FROM measured
