SELECT table_name, run_day, month, status, count(*) AS written_rows,
    if(status = 'expired', 0, count(*)) AS stored_rows
FROM (VALUES ('raw'), ('curated')) names(table_name),
    (VALUES (DATE '2023-12-01', 'expired'), (DATE '2023-12-02', 'kept'),
        (DATE '2023-12-31', 'current')) runs(run_day, status),
    (
        SELECT month, NULL AS published_at FROM typed_incidents
        UNION ALL
        SELECT month, published_at FROM typed_updates WHERE change_kind = 'insert'
    )
WHERE published_at IS NULL OR published_at < run_day
GROUP BY table_name, run_day, month, status
