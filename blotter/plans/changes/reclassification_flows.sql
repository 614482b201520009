SELECT from_type, to_type, count(*) AS reports,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM (
    SELECT first(category ORDER BY updated_at, category) AS from_type,
        last(category ORDER BY updated_at, category) AS to_type
    FROM ranked_versions
    WHERE NOT deleted AND category IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY id
)
GROUP BY from_type, to_type
