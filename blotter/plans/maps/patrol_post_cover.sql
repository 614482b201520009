WITH RECURSIVE points AS MATERIALIZED (
    SELECT list(facility_id) AS in_reach, n
    FROM (SELECT x, y, count(*) AS n FROM typed_incidents GROUP BY ALL) p
    JOIN facilities f ON (f.x - p.x) * (f.x - p.x) + (f.y - p.y) * (f.y - p.y) <= 4000000
    GROUP BY p.x, p.y, n
), picks AS (
    SELECT []::BIGINT[] AS chosen, 0::BIGINT AS new_rows
    UNION ALL (
        SELECT list_append(chosen, candidate), sum(n)
        FROM (
            SELECT chosen, unnest(in_reach) AS candidate, n
            FROM picks
            JOIN points ON NOT list_has_any(chosen, in_reach)
            WHERE len(chosen) < 20
        )
        GROUP BY chosen, candidate
        ORDER BY sum(n) DESC, candidate
        LIMIT 1
    )
)
SELECT len(chosen)::INT AS pick, chosen[-1] AS facility_id, new_rows,
    (sum(new_rows) OVER (ORDER BY pick))::BIGINT AS covered_rows
FROM picks
WHERE len(chosen) > 0
