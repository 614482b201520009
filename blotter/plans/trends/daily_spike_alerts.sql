WITH counts AS (
    SELECT district_no AS district, new_date, count(*) AS count
    FROM typed_incidents
    WHERE district_no IS NOT NULL
    GROUP BY ALL
), sums AS (
    SELECT a.*, coalesce(sum(b.count), 0) AS s, coalesce(sum(b.count * b.count), 0) AS q
    FROM counts a
    LEFT JOIN counts b ON a.district = b.district AND a.new_date - b.new_date BETWEEN 1 AND 28
    WHERE a.new_date >= '2001-01-29'
    GROUP BY ALL
)
SELECT district, new_date, count, s / 28 AS baseline, sqrt(28 * q - s * s) / 28 AS spread,
    (count - baseline) / greatest(spread, 1) AS score
FROM sums
WHERE 28 * count > s AND (28 * count - s) * (28 * count - s) > 9 * greatest(28 * q - s * s, 784)
