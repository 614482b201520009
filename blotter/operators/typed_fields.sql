-- Every column of the source, and beside them the typed readings of its text.
SELECT *,
    CASE WHEN regexp_full_match(date_text,
            ' *\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]?\d:[0-5]?\d [AaPp][Mm] *')
        AND date_text NOT LIKE '%/0000 %'
        THEN try_strptime(upper(trim(date_text, ' ')), '%m/%d/%Y %I:%M:%S %p') END AS occurred_at,
    CASE WHEN regexp_full_match(updated_on,
            ' *\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]?\d:[0-5]?\d [AaPp][Mm] *')
        AND updated_on NOT LIKE '%/0000 %'
        THEN try_strptime(upper(trim(updated_on, ' ')), '%m/%d/%Y %I:%M:%S %p') END AS updated_at,
    occurred_at::DATE AS new_date,
    date_trunc('month', occurred_at)::DATE AS month,
    year(occurred_at)::INT AS calendar_year,
    upper(replace(trim(primary_type, ' '), 'ß', 'SS')) AS category,
    upper(replace(trim(location_description, ' '), 'ß', 'SS')) AS place,
    upper(replace(trim(block, ' '), 'ß', 'SS')) AS street_block,
    lpad(upper(trim(iucr, ' ')), greatest(length(trim(iucr, ' ')), 4)::INT, '0') AS offense_code,
    CASE upper(trim(arrest, ' ')) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS is_arrest,
    CASE upper(trim(domestic, ' ')) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END
        AS is_domestic,
    try_cast(regexp_extract(beat, '^ *(\d{1,9})(\.0)? *$', 1) AS INT) AS beat_no,
    try_cast(regexp_extract(district, '^ *(\d{1,9})(\.0)? *$', 1) AS INT) AS district_no,
    try_cast(regexp_extract(ward, '^ *(\d{1,9})(\.0)? *$', 1) AS INT) AS ward_no,
    try_cast(regexp_extract(community_area, '^ *(\d{1,9})(\.0)? *$', 1) AS INT) AS area_no,
    try_cast(regexp_extract(x_coordinate, '^ *(\d{1,9})(\.0)? *$', 1) AS BIGINT) AS east,
    try_cast(regexp_extract(y_coordinate, '^ *(\d{1,9})(\.0)? *$', 1) AS BIGINT) AS north,
    CASE WHEN east > 0 AND north > 0 THEN east END AS x,
    CASE WHEN east > 0 AND north > 0 THEN north END AS y
FROM $source
