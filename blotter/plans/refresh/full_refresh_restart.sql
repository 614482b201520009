SELECT unnest(['raw', 'curated', 'category', 'daily']) AS table_name,
    unnest([records, records, categories, days]) AS stored_rows, records AS incident_rows
FROM (
    SELECT count(*) AS records, count(DISTINCT [primary_type]) AS categories,
        count(DISTINCT [new_date]) AS days
    FROM typed_records
    WHERE folder = 'landing'
)
