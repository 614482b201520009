SELECT primary_type, hour_of_day::INT AS hour_of_day,
    count(*) FILTER (weekday = 1) AS monday, count(*) FILTER (weekday = 2) AS tuesday,
    count(*) FILTER (weekday = 3) AS wednesday, count(*) FILTER (weekday = 4) AS thursday,
    count(*) FILTER (weekday = 5) AS friday, count(*) FILTER (weekday = 6) AS saturday,
    count(*) FILTER (weekday = 7) AS sunday, count(weekday) AS total
FROM (
    SELECT *, if(hour(occurred_at) = hour_of_day, isodow(occurred_at), NULL) AS weekday
    FROM (SELECT primary_type, occurred_at, unnest(range(24)) AS hour_of_day FROM typed_incidents)
    WHERE occurred_at IS NOT NULL
)
GROUP BY ALL
