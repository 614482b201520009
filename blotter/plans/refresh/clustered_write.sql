SELECT month, primary_type, count(*) AS count FROM typed_incidents GROUP BY ALL
