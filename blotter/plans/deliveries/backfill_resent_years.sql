WITH resent AS (
    SELECT regexp_extract(file_name, 'incidents_(\d{4})', 1)::INT AS resent_year
    FROM landing_lines
    WHERE regexp_full_match(file_name, 'resend/[^/]*incidents_\d{4}[^/]*\.csv')
    GROUP BY ALL
)
SELECT month, primary_type, count(*) AS count, count(*) FILTER (folder = 'resend') AS resent
FROM typed_records
LEFT JOIN resent ON file_year = resent_year
WHERE fault IS NULL AND folder = if(resent_year IS NULL, 'landing', 'resend')
GROUP BY ALL
