SELECT calendar_year, primary_type, count(*) AS count,
    count(*) FILTER (is_arrest) / nullif(count(is_arrest), 0) AS arrest_rate,
    count(*) FILTER (is_domestic) / nullif(count(is_domestic), 0) AS domestic_rate,
    count(*) FILTER (is_arrest AND is_domestic)
        / nullif(count(is_arrest) FILTER (is_domestic), 0) AS domestic_arrest_rate
FROM typed_incidents
WHERE calendar_year IS NOT NULL
GROUP BY ALL
