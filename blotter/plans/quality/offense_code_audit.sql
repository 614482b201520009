SELECT offense_code AS iucr, category AS primary_type, listed_type,
    CASE WHEN offense_code IS NULL THEN 'no_code' WHEN listed_type IS NULL THEN 'unlisted'
        WHEN category IS NULL THEN 'no_category' WHEN category <> listed_type THEN 'mismatch'
        ELSE 'ok' END AS status,
    count(*) AS count
FROM typed_incidents
LEFT JOIN (
    SELECT iucr AS offense_code, upper(trim(primary_type, ' ')) AS listed_type FROM offense_codes
) USING (offense_code)
GROUP BY ALL
