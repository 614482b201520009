SELECT * EXCLUDE (file_name, line_no, line_text, folder, file_year, fault)
FROM csv_records
WHERE folder = 'landing'
