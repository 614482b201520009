SELECT file_name, month, count(*) AS count
FROM typed_records
WHERE folder = 'landing' AND fault IS NULL
GROUP BY ALL
