-- Every record of every delivered CSV file, with its fields and its fault.
SELECT file_name, line_no, line_text,
    regexp_extract(file_name, '^(.*)/', 1) AS folder,
    try_cast(regexp_extract(file_name, 'incidents_(\d{4})', 1) AS INT) AS file_year,
    try_cast(f[1] AS BIGINT) AS id, f[2] AS case_number, f[3] AS date_text, f[4] AS block,
    f[5] AS iucr, f[6] AS primary_type, f[7] AS description, f[8] AS location_description,
    f[9] AS arrest, f[10] AS domestic, f[11] AS beat, f[12] AS district, f[13] AS ward,
    f[14] AS community_area, f[15] AS fbi_code, f[16] AS x_coordinate, f[17] AS y_coordinate,
    try_cast(f[18] AS BIGINT) AS incident_year, f[19] AS updated_on,
    try_cast(f[20] AS DOUBLE) AS latitude, try_cast(f[21] AS DOUBLE) AS longitude,
    f[22] AS location_text,
    CASE WHEN f IS NULL THEN 'bad_shape'
        WHEN list_bool_or([
            NOT regexp_full_match(n, '[+-]?\d+') OR try_cast(n AS BIGINT) IS NULL
            FOR n IN [f[1], f[18]] IF n IS NOT NULL]) THEN 'bad_number'
        WHEN list_bool_or([
            NOT regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            FOR n IN [f[20], f[21]]]) THEN 'bad_number'
        WHEN f[3] IS NOT NULL AND (
            NOT regexp_full_match(f[3],
                ' *\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]?\d:[0-5]?\d [AaPp][Mm] *')
            OR f[3] LIKE '%/0000 %'
            OR try_strptime(upper(trim(f[3], ' ')), '%m/%d/%Y %I:%M:%S %p') IS NULL) THEN 'bad_date'
    END AS fault
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){22}') THEN [
            nullif(CASE WHEN v LIKE '"%' THEN replace(v[2:-3], '""', '"') ELSE left(v, -1) END, '')
            FOR v IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')]
        END AS f
    FROM landing_lines
    WHERE file_name LIKE '$files' AND line_no > 1 AND line_text <> ''
)
