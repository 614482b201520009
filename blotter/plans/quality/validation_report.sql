WITH listed AS (
    SELECT DISTINCT try_cast(regexp_extract(beat, '^ *(\d{1,9})(\.0)? *$', 1) AS INT) AS beat_no,
        try_cast(regexp_extract(district, '^ *(\d{1,9})(\.0)? *$', 1) AS INT) AS district_no
    FROM beats
), verdicts AS (
    SELECT incident_year,
        id IS NULL AS id_missing,
        count(id) OVER (PARTITION BY id) > 1 AS id_repeated,
        occurred_at IS NULL AS time_missing,
        calendar_year <> incident_year AS year_mismatch,
        updated_at < occurred_at AS updated_before_event,
        is_arrest IS NULL OR is_domestic IS NULL AS flag_unknown,
        x IS NULL AS point_missing,
        listed.beat_no IS NULL AS beat_mismatch
    FROM typed_incidents
    LEFT JOIN listed USING (beat_no, district_no)
)
SELECT incident_year, rule, count(*) AS checked_rows, count(*) FILTER (broken) AS failed_rows
FROM verdicts UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (incident_year))))
GROUP BY ALL
