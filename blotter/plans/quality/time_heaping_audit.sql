SELECT category AS primary_type, count(*) AS count,
    count(*) FILTER (occurred_at::TIME < '00:01:00') / count(*) AS at_midnight,
    count(*) FILTER (minute(occurred_at) = 0) / count(*) AS on_the_hour,
    count(*) FILTER (new_date = month) / count(*) AS on_the_first
FROM typed_incidents
WHERE occurred_at IS NOT NULL
GROUP BY ALL
