SELECT case_number, count(*) AS source_rows, count(DISTINCT id) AS reports,
    min(occurred_at) AS first_time, coalesce(bool_or(is_arrest), false) AS any_arrest,
    string_agg(DISTINCT category, '|' ORDER BY category) AS categories
FROM typed_incidents
WHERE case_number IS NOT NULL
GROUP BY ALL
