WITH counts AS (
    SELECT column_name, value, count(*) AS n,
        if(column_name IN ('id', 'incident_year', 'latitude', 'longitude'), NULL, value) AS text
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (
            SELECT * REPLACE (if(latitude = 0, 0, latitude) AS latitude,
                if(longitude = 0, 0, longitude) AS longitude)
            FROM incidents
        )
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    count(value) AS distinct_values, max(length(text))::INT AS max_length,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
    max(n) FILTER (text IS NOT NULL) AS top_rows
FROM (SELECT column_name FROM (DESCRIBE incidents))
LEFT JOIN counts USING (column_name)
GROUP BY ALL
