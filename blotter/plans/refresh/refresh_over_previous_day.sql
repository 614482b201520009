SELECT month, primary_type, count(*) AS count
FROM typed_records
WHERE folder = 'landing'
GROUP BY ALL
