WITH deliveries AS (
    SELECT update_id, count(*) AS n FROM incident_updates GROUP BY ALL
), verdicts AS (
    SELECT date_trunc('month', published_at)::DATE AS month, change_kind, id, updated_at, n,
        EXISTS (FROM incidents e WHERE e.id = m.id)
            OR EXISTS (FROM incident_updates a WHERE a.id = m.id AND a.change_kind = 'insert')
            AS is_known,
        EXISTS (FROM typed_incidents e
            WHERE e.id = m.id AND e.updated_at > coalesce(m.updated_at, '-infinity')) AS is_outdated
    FROM typed_updates m
    JOIN deliveries USING (update_id)
)
SELECT month, change_kind, count(*) AS messages, sum(n - 1)::BIGINT AS redeliveries,
    count(*) - count(id) AS without_id, count(*) - count(updated_at) AS without_edit_time,
    count(id) FILTER (NOT is_known) AS orphans, count(*) FILTER (is_outdated) AS outdated
FROM verdicts
GROUP BY ALL
