SELECT primary_type, count(*) AS count FROM incidents GROUP BY ALL
