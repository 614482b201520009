SELECT f[1] AS id, f[2] AS case_number, f[3] AS date_text, f[4] AS block, f[5] AS iucr,
    f[6] AS primary_type, f[7] AS description, f[8] AS location_description, f[9] AS arrest,
    f[10] AS domestic, f[11] AS beat, f[12] AS district, f[13] AS ward, f[14] AS community_area,
    f[15] AS fbi_code, f[16] AS x_coordinate, f[17] AS y_coordinate, f[18] AS incident_year,
    f[19] AS updated_on, f[20] AS latitude, f[21] AS longitude, f[22] AS location_text
FROM (
    SELECT [
        nullif(CASE WHEN v LIKE '"%' THEN replace(v[2:-3], '""', '"') ELSE left(v, -1) END, '')
        FOR v IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')] AS f
    FROM csv_records
    WHERE folder = 'landing'
)
