WITH areas AS (
    SELECT try_cast(regexp_extract(community_area, '^ *(\d{1,9})(\.0)? *$', 1) AS INT) AS area_no,
        unnest(range(2001, 2023))::INT AS calendar_year, area_name
    FROM community_areas
), census AS (
    SELECT try_cast(regexp_extract(community_area, '^ *(\d{1,9})(\.0)? *$', 1) AS INT) AS area_no,
        census_year, residents
    FROM area_census
    WHERE residents IS NOT NULL
), counts AS (
    SELECT area_no, calendar_year, count(*) AS n, count(*) FILTER (offense_code IN (
        SELECT iucr FROM offense_codes WHERE offense_group = 'violent')) AS v
    FROM typed_incidents
    GROUP BY area_no, calendar_year
)
SELECT a.area_no AS community_area, a.calendar_year, area_name, coalesce(n, 0) AS count,
    coalesce(v, 0) AS violent, residents, 100000 * count / nullif(residents, 0) AS rate,
    100000 * violent / nullif(residents, 0) AS violent_rate
FROM areas a
LEFT JOIN counts USING (area_no, calendar_year)
ASOF LEFT JOIN census ON census.area_no = a.area_no AND a.calendar_year >= census_year
