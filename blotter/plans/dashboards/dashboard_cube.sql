SELECT grouping(calendar_year, district_no, primary_type)::INT AS rolled_up, calendar_year,
    district_no AS district, primary_type, count(*) AS count,
    count(*) FILTER (is_arrest) AS arrests, count(DISTINCT case_number) AS cases
FROM typed_incidents
GROUP BY CUBE (calendar_year, district_no, primary_type)
HAVING count(*) > 0
