WITH reports AS (
    SELECT a.category,
        min(b.published_at) FILTER (b.change_kind = 'update') = min(b.published_at) AS arrested,
        coalesce(min(b.published_at), (SELECT max(published_at) FROM incident_updates))::DATE
            - a.published_at::DATE AS days
    FROM typed_updates a
    LEFT JOIN (
        FROM typed_updates WHERE change_kind = 'update' AND is_arrest OR change_kind = 'delete'
    ) b ON a.id = b.id AND b.published_at >= a.published_at
    WHERE a.change_kind = 'insert' AND a.id IS NOT NULL AND NOT a.is_arrest
    GROUP BY a.update_id, a.category, a.published_at
), steps AS (
    SELECT category AS primary_type, days::INT AS days,
        (SELECT count(*) FROM reports r
            WHERE r.category IS NOT DISTINCT FROM s.category AND r.days >= s.days) AS open_reports,
        count(*) AS arrests
    FROM reports s
    WHERE arrested
    GROUP BY category, s.days
)
SELECT *,
    1 - product(1 - arrests / open_reports) OVER (PARTITION BY primary_type ORDER BY days) AS share
FROM steps
