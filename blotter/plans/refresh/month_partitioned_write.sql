SELECT month, count(*) AS count, min(new_date) AS first_day, max(new_date) AS last_day
FROM typed_incidents
GROUP BY ALL
