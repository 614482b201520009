SELECT file_name, count(line_no) AS records,
    count(*) FILTER (fault = 'bad_shape') AS bad_shape,
    count(*) FILTER (fault = 'bad_number') AS bad_number,
    count(*) FILTER (fault = 'bad_date') AS bad_date,
    min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line,
    count(fault) = 0 AS loadable
FROM (SELECT DISTINCT file_name FROM landing_lines WHERE file_name LIKE '%.csv')
LEFT JOIN csv_records USING (file_name)
GROUP BY ALL
