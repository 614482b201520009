SELECT file_name, line_no, 'loaded' AS status, id, primary_type, new_date, NULL::VARCHAR AS raw_line
FROM typed_records
WHERE fault IS NULL
UNION ALL
SELECT file_name, line_no, fault, NULL, NULL, NULL, line_text
FROM typed_records
WHERE fault IS NOT NULL
