WITH roster AS (
    SELECT try_cast(regexp_extract(beat, '^ *(\d{1,9})(\.0)? *$', 1) AS INT) AS beat_no,
        try_cast(regexp_extract(district, '^ *(\d{1,9})(\.0)? *$', 1) AS INT) AS district,
        unnest(range(2001, 2023))::INT AS calendar_year, officers
    FROM beats
), counts AS (
    SELECT beat_no, calendar_year, count(*) AS n, sum(harm_weight)::BIGINT AS weight
    FROM typed_incidents
    LEFT JOIN offense_codes ON offense_codes.iucr = offense_code
    GROUP BY ALL
)
SELECT beat_no AS beat, calendar_year, district, coalesce(n, 0) AS count,
    coalesce(weight, 0) AS harm, harm / nullif(officers, 0) AS harm_per_officer,
    (rank() OVER (PARTITION BY district, calendar_year ORDER BY harm DESC))::INT AS harm_rank
FROM roster
LEFT JOIN counts USING (beat_no, calendar_year)
