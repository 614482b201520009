WITH reports AS (
    SELECT month(occurred_at) AS m,
        greatest(date_diff('month', occurred_at, published_at), 0) AS lag
    FROM typed_updates
    WHERE change_kind = 'insert' AND published_at < '2024-01-01' AND calendar_year = 2023
), factors AS (
    SELECT k, coalesce(
        (SELECT count(*) FROM reports WHERE m <= 11 - k AND lag <= k + 1)
        / nullif((SELECT count(*) FROM reports WHERE m <= 11 - k AND lag <= k), 0), 1) AS factor
    FROM range(11) lags(k)
)
SELECT make_date(2023, n, 1) AS month, reported,
    reported * coalesce((SELECT product(factor) FROM factors WHERE k >= 12 - n), 1) AS expected
FROM (
    SELECT n, count(m) AS reported FROM range(1, 13) months(n) LEFT JOIN reports ON m = n GROUP BY n
)
