-- Orders and revenue per half-year member.
WITH periods AS (
    SELECT start::DATE AS period_start, (start + INTERVAL 6 MONTH)::DATE - 1 AS period_end,
        'orders' || strftime(start, '_%Y_%m') || strftime(period_end, '_%m') AS member_name
    FROM range(DATE '1995-04-01', DATE '1997-05-12', INTERVAL 6 MONTH) AS starts(start)
)
SELECT member_name, count(o_orderkey) AS row_count,
    coalesce(sum(TRY_CAST(round(o_totalprice * 100) AS BIGINT)), 0)::BIGINT AS revenue_cents
FROM periods LEFT JOIN orders ON o_orderdate::DATE BETWEEN period_start AND period_end
GROUP BY ALL
