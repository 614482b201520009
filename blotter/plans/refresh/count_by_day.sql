SELECT new_date, count(*) AS count FROM typed_incidents GROUP BY ALL
