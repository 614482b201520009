SELECT a.update_id, a.id, a.published_at AS reported_at, min(b.published_at) AS arrest_at
FROM typed_updates a
LEFT JOIN (SELECT * FROM typed_updates WHERE change_kind = 'update' AND is_arrest) b
    ON a.id = b.id AND b.published_at BETWEEN a.published_at AND a.published_at + INTERVAL 720 HOUR
WHERE a.change_kind = 'insert' AND a.id IS NOT NULL AND NOT a.is_arrest
GROUP BY ALL
