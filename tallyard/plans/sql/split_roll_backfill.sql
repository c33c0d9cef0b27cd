-- After split, roll and backfill the orders lie as one longer split would have put them.
WITH periods AS (
    SELECT start::DATE AS period_start, (start + INTERVAL 6 MONTH)::DATE - 1 AS period_end,
        'orders' || strftime(start, '_%Y_%m') || strftime(period_end, '_%m') AS member_name
    FROM range(DATE '1995-04-01', DATE '1998-04-01', INTERVAL 6 MONTH) AS starts(start)
)
SELECT member_name, period_start, period_end, count(o_orderkey) AS row_count,
    count(*) FILTER (o_orderdate >= DATE '1997-10-01') AS backfilled_rows
FROM periods LEFT JOIN orders ON o_orderdate::DATE BETWEEN period_start AND period_end
GROUP BY ALL
